"""Compare sketch-based estimates with exact results on groups large enough to make sketches lossy."""

from datetime import timedelta

import pytest

from ledger_risk.ledger import activity
from ledger_risk.ledger.events import clean_events
from tests.builders import event, make_events_df, collect_sorted_rows


@pytest.fixture(scope="module")
def events(spark):
    """Return events on four dates 15 days apart, skewed towards a few of thousands of wallets."""
    ledger_df = spark.range(120_000, numPartitions=7).selectExpr(
        "string(int(pow(30000, pmod(xxhash64(id), 100000) / 100000))) AS user_wallet",
        "'mainnet' AS network",
        "id % 4 * 15 * 86400 AS epoch_seconds",
        "if(id < 3, 'rare', 'deposit') AS action",
        "struct(string(pow(hash(id) % 5000, 3)) AS amount, 'DAI' AS asset_symbol) AS action_data",
    )
    return clean_events(ledger_df)


@pytest.fixture(scope="module")
def exact(events):
    return (
        events.select("wallet", "event_date", "action", "amount").toArrow().to_pandas()
    )


def test_active_wallet_estimates_are_within_five_percent(events, exact):
    estimates = activity.estimate_active_wallets(events).collect()
    assert len(estimates) == 4
    for row in estimates:
        day_pdf = exact[exact.event_date == row.event_date]
        trailing_30d_pdf = exact[
            exact.event_date.between(row.event_date - timedelta(29), row.event_date)
        ]
        assert row.events == len(day_pdf)
        assert row.wallets_day == pytest.approx(day_pdf.wallet.nunique(), rel=0.05)
        assert row.wallets_30d == pytest.approx(
            trailing_30d_pdf.wallet.nunique(), rel=0.05
        )


def test_empty_string_wallet_counts_as_active(spark):
    edge_case_events = [
        event(""),
        event(""),
        event("a", None),
        event("b", network=None),
    ]
    result_df = activity.estimate_active_wallets(
        make_events_df(spark, edge_case_events)
    )
    assert collect_sorted_rows(result_df, "events", "wallets_day", "wallets_30d") == [
        (2, 1, 1)
    ]


def test_quantiles_are_observed_amounts_within_rank_error(events, exact):
    estimates = activity.estimate_amount_quantiles(events).collect()
    assert len(estimates) == 2
    for row in estimates:
        amounts = exact.amount[exact.action == row.action]
        assert row.events == len(amounts)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (amounts == value).any()
            assert (
                (amounts < value).mean() - 0.002
                <= quantile
                <= (amounts <= value).mean() + 0.002
            )


def test_busiest_wallet_estimates_include_all_heavy_hitters(events, exact):
    exact_counts = exact.groupby(["event_date", "wallet"]).size()
    estimates = activity.estimate_busiest_wallets(events).collect()
    reported_keys = {(row.event_date, row.wallet) for row in estimates}
    assert set(exact_counts[exact_counts >= 300].index) <= reported_keys
    assert reported_keys and reported_keys <= set(
        exact_counts[exact_counts >= 150].index
    )
    for row in estimates:
        assert row.day_events == 30_000
        assert (
            abs(row.estimated_events - exact_counts[row.event_date, row.wallet]) <= 150
        )
