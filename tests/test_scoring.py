"""Test features and scores with a worked example, edge cases and property-based checks."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import avg

from ledger_risk.ledger.timing import compute_action_gaps
from ledger_risk.rules import FEATURES
from ledger_risk.scoring import explain, history, reports, stability, variants
from ledger_risk.scoring.features import wallet_features
from ledger_risk.scoring.scale import Population, ScoreScale, score_events
from tests.builders import (
    NEW_YEAR_EPOCH,
    event,
    make_events_df,
    make_df,
    collect_sorted_rows,
)

DAY = 86_400

EXAMPLE_EVENTS = [
    event(wallet, NEW_YEAR_EPOCH + seconds, action, amount)
    for wallet, seconds, action, amount in [
        ("A", 0, "deposit", 1000),
        ("A", DAY, "borrow", 400),
        ("A", 2 * DAY, "repay", 400),
        ("A", 4 * DAY, "redeemunderlying", 600),
        ("B", 0, "deposit", 100),
        ("B", 60, "borrow", 90),
        ("B", 120, "liquidationcall", 0),
        ("C", 0, "deposit", 50),
        ("D", DAY - 1, "borrow", 200),
        ("D", DAY, "repay", 250),
        ("E", 0, "deposit", 0),
        ("E", 0, "deposit", 10),
    ]
]
EXAMPLE_SCORES = [("A", 1000), ("B", 0), ("C", 439), ("D", 835), ("E", 444)]


@pytest.fixture(scope="module")
def example(spark):
    return Population.of(wallet_features(make_events_df(spark, EXAMPLE_EVENTS)))


def test_worked_example(example):
    feature_cols = ["repay_ratio", "borrow_to_deposit_ratio", *FEATURES[-3:]]
    assert collect_sorted_rows(example.features, "wallet", *feature_cols) == [
        ("A", 1, 0.4, 115_200, 4, pytest.approx(1.999999994)),
        ("B", 0, 0.9, 60, 1, pytest.approx(1.584962496)),
        ("C", 0, 0, 0, 1, pytest.approx(-1.442695e-9)),
        ("D", 1.25, 0, 1, 2, pytest.approx(0.999999997)),
        ("E", 0, 0, 0, 1, pytest.approx(-1.442695e-9)),
    ]
    assert collect_sorted_rows(example.scores) == EXAMPLE_SCORES


def test_features_handle_missing_action_timestamp_or_amount(spark):
    ledger = [
        event("blank", None, None),
        event("odd", 0, None),
        event("odd", None, "borrow", -5),
        event("odd", 31 * DAY, "repay", "nan"),
        event("odd", 31 * DAY, None),
    ]
    blank_row, odd_row = (
        wallet_features(make_events_df(spark, ledger)).orderBy("wallet").collect()
    )
    assert {name: blank_row[name] for name in FEATURES if blank_row[name] != 0} == {
        "num_actions": 1
    }
    assert {name: odd_row[name] for name in FEATURES if odd_row[name] != 0} == {
        "num_borrows": 1,
        "total_borrowed": -5,
        "num_repays": 1,
        "num_actions": 4,
        "avg_time_between_actions": 15.5 * DAY,
        "distinct_days_active": 2,
        "action_entropy": pytest.approx(1),
    }


def test_distinct_days_active_counts_each_day_of_leap_year_once(spark):
    ledger = [
        event("a", NEW_YEAR_EPOCH + day * DAY, action)
        for day in range(366)
        for action in "xy"
    ]
    assert (
        wallet_features(make_events_df(spark, ledger)).first().distinct_days_active
        == 366
    )


@pytest.mark.parametrize("wallets", [["a"], ["a", "b"]])
def test_zero_variance_population_scores_zero(spark, wallets):
    population = Population.of(
        wallet_features(make_events_df(spark, map(event, wallets)))
    )
    assert collect_sorted_rows(population.scores) == [(wallet, 0) for wallet in wallets]
    assert explain.score_reasons(population).isEmpty()
    assert (
        collect_sorted_rows(explain.feature_correlations(population), "correlation")
        == [(None,)] * 91
    )


def test_scoring_handles_overflowing_totals(spark):
    ledger = [
        event("whale", amount="1e308"),
        event("whale", amount="1e308"),
        event("minnow"),
    ]
    assert collect_sorted_rows(score_events(make_events_df(spark, ledger))) == [
        ("minnow", 0),
        ("whale", 1000),
    ]


def test_distribution_includes_empty_bands_in_order(example):
    actual = reports.score_distribution(example.scores).collect()
    assert [row.band for row in actual] == list(range(1, 11))
    assert [row.wallet_count for row in actual] == [1, 0, 0, 0, 2, 0, 0, 0, 1, 1]


def test_saved_scale_preserves_existing_scores_and_clips_new_ones(
    spark, example, tmp_path
):
    example.scale.save(spark, str(tmp_path / "scale"))
    loaded_scale = ScoreScale.load(spark, str(tmp_path / "scale"))
    assert loaded_scale == example.scale
    outlier_events = [
        event("W", NEW_YEAR_EPOCH + 9 * n * DAY, "repay", 10**9) for n in range(9)
    ]
    outlier_events += [event("W", action="borrow"), event("W", amount=10**9)]
    features_df = wallet_features(
        make_events_df(spark, EXAMPLE_EVENTS + outlier_events)
    )
    assert collect_sorted_rows(Population(features_df, loaded_scale).scores) == [
        *EXAMPLE_SCORES,
        ("W", 1000),
    ]


def test_profiles_ignore_unknown_features_and_non_finite_weights(spark, example):
    rows = [
        ("useless", "wallet_age", 1.0),
        ("useless", "num_actions", float("nan")),
        ("wary", "num_liquidations", -2.0),
        ("wary", "num_deposits", float("inf")),
    ]
    actual_df = variants.weight_profile_scores(
        example, make_df(spark, rows, "weight_profiles")
    )
    scores = [
        score
        for *_, score in collect_sorted_rows(
            actual_df, "profile", "wallet", "credit_score"
        )
    ]
    assert scores == [0, 0, 0, 0, 0, 1000, 0, 1000, 1000, 1000]


def test_protocols_are_scored_independently(spark):
    other_events = [
        event("A", amount=10**9, protocol="other"),
        event("Z", network=None),
    ]
    actual_df = variants.protocol_scores(
        make_events_df(spark, EXAMPLE_EVENTS + other_events)
    )
    assert collect_sorted_rows(
        actual_df, "protocol", "wallet", "credit_score", "population"
    ) == [
        *(("lend", *row, 5) for row in EXAMPLE_SCORES),
        ("other", "A", 0, 1),
    ]


def test_rerunning_month_overwrites_only_its_partition(spark, tmp_path):
    path = str(tmp_path / "history")
    march_epoch = NEW_YEAR_EPOCH + 70 * DAY
    ledger = [
        *EXAMPLE_EVENTS,
        event("C", march_epoch, "repay", 5),
        event("untimed", None),
    ]
    history.write_history(
        history.compute_score_history(make_events_df(spark, ledger)), path
    )
    january_files = sorted(tmp_path.glob("history/month_start=2024-01-01/*"))

    updated_df = make_events_df(spark, [*ledger, event("F", march_epoch, "borrow", 9)])
    history.write_history(history.month_end_scores(updated_df, date(2024, 3, 15)), path)
    stored_rows = collect_sorted_rows(history.read_history(spark, path))
    assert stored_rows == collect_sorted_rows(history.compute_score_history(updated_df))
    assert [row[1:3] for row in stored_rows if row[0].month == 1] == EXAMPLE_SCORES
    assert (
        january_files == sorted(tmp_path.glob("history/month_start=2024-01-01/*")) != []
    )

    failing_df = history.month_end_scores(updated_df, date(2024, 3, 15))
    failing_df = failing_df.selectExpr(
        "* EXCEPT (wallet)", "string(raise_error('halfway')) AS wallet"
    )
    with pytest.raises(PySparkException, match="halfway"):
        history.write_history(failing_df, path)
    assert collect_sorted_rows(history.read_history(spark, path)) == stored_rows


def test_score_changes_from_new_wallet_are_attributed_to_population(spark, example):
    events_df = make_events_df(spark, [*EXAMPLE_EVENTS, event("whale", amount=10**6)])
    current_population = Population.of(wallet_features(events_df))
    attribution_df = stability.attribute_score_changes(example, current_population)
    assert (
        collect_sorted_rows(attribution_df, "wallet", "previous_score")
        == EXAMPLE_SCORES
    )
    assert collect_sorted_rows(attribution_df, "own_points") == [(0,)] * 5
    assert not attribution_df.filter("population_points != 0").isEmpty()

    max_wallet_df = stability.find_feature_max_wallets(current_population).filter(
        "feature = 'total_deposited'"
    )
    assert collect_sorted_rows(max_wallet_df) == [
        ("total_deposited", "whale", 10**6, 1000, 5 / 6)
    ]


def test_drift_is_zero_until_wallets_change_bands(spark):
    scores_by_month = {1: (0, 1000), 2: (100, 901), 3: (0, 0), 5: (500, 500)}
    rows = [
        (date(2024, month, 1), score)
        for month in scores_by_month
        for score in scores_by_month[month]
    ]
    drift_df = stability.score_drift(
        make_df(spark, rows, "month_start date, credit_score int")
    )
    stability_indexes = [
        index
        for _, index in collect_sorted_rows(drift_df, "month_start", "stability_index")
    ]
    assert stability_indexes == [None, 0, pytest.approx(math.log(5) / 7), None]


event_strategy = st.builds(
    event,
    st.sampled_from(["a", "A", "b", "", None]),
    st.none() | st.integers(-1, 90 * DAY),
    st.sampled_from(["deposit", "Borrow", "repay", "liquidationcall", "swap", None]),
    st.none() | st.integers(-5, 500) | st.just("nan"),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(ledger=st.lists(event_strategy, min_size=5, max_size=40))
def test_scoring_invariants_hold_for_any_ledger(spark, ledger):
    events_df = make_events_df(spark, ledger)
    population = Population.of(wallet_features(events_df))
    scores = dict(collect_sorted_rows(population.scores))
    assert scores.keys() == {row["user_wallet"] for row in ledger} - {None}
    assert min(scores.values(), default=0) == 0
    assert max(scores.values(), default=0) in (0, 1000)
    assert (
        dict(
            collect_sorted_rows(
                score_events(make_events_df(spark, ledger[::-1]).repartition(3))
            )
        )
        == scores
    )

    mean_gaps = dict(
        collect_sorted_rows(
            compute_action_gaps(events_df).groupBy("wallet").agg(avg("gap_seconds"))
        )
    )
    for wallet, mean_gap in collect_sorted_rows(
        population.features, "wallet", "avg_time_between_actions"
    ):
        assert mean_gap == pytest.approx(mean_gaps.get(wallet, 0))
