"""Test ledger analyses on handwritten rows, and against pure-Python references on random data."""

import random
import statistics
from collections import Counter, defaultdict, deque
from datetime import date
from decimal import Decimal

import pytest

from ledger_risk.ledger import debt, timing
from ledger_risk.ledger.prices import get_latest_prices, with_prices
from ledger_risk.ledger.validation import BadAmountError, validate_ledger
from tests.builders import (
    NEW_YEAR_EPOCH,
    event,
    make_events_df,
    make_df,
    utc_datetime,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("many_slices")

ACTIONS = [
    "borrow",
    "borrow",
    "repay",
    "liquidationcall",
    "deposit",
    "redeemunderlying",
]


def random_ledger(step_seconds):
    """Generate events for one high-volume and two low-volume wallets, at or near multiples of `step_seconds`."""
    rng = random.Random(step_seconds)
    amounts = ["1", "2", "3", "0.00000001", "7.5", "40", "900000000000000000.00000001"]
    return [
        event(
            rng.choice(["busy", "busy", "busy", "quiet", ""]),
            NEW_YEAR_EPOCH
            + rng.randrange(-12, 12) * step_seconds
            + rng.choice([-1, 0, 0, 1]),
            rng.choice(ACTIONS),
            rng.choices(amounts, [9, 9, 9, 3, 3, 3, 0.3])[0],
            rng.choice(["DAI", "DAI", "ETH"]),
        )
        for _ in range(400)
    ]


def group_times_by_wallet(ledger):
    times = defaultdict(list)
    for row in sorted(
        ledger, key=lambda row: (row["user_wallet"], row["epoch_seconds"])
    ):
        times[row["user_wallet"]].append(row["epoch_seconds"])
    return times


def test_cleaning_casts_fields_and_drops_only_null_wallets(spark):
    ledger = [
        event(None),
        event("", 0, "DÉPÔT ", action_data=None),
        event("A", NEW_YEAR_EPOCH - 1, None, "nan"),
        event("a", NEW_YEAR_EPOCH * 1000, "Borrow", " 2. "),
        event("b", -1),
    ]
    assert collect_sorted_rows(
        make_events_df(spark, ledger), "wallet", "event_date", "action", "amount"
    ) == [
        ("", date(1970, 1, 1), "dépôt ", 0),
        ("A", date(2023, 12, 31), None, None),
        ("a", None, "borrow", 2),
        ("b", None, "deposit", 1),
    ]


def test_validation_quarantines_full_records(spark, tmp_path):
    duplicate = event("a", record_id="twice")
    invalid = event("", None, "", "n/a", record_id="broken")
    ledger_df = make_df(
        spark,
        [duplicate, duplicate, invalid, event(" ", 0, " ", None)],
        "ledger_events",
    )
    problems = ["no_wallet", "no_action", "bad_time", "bad_amount"]
    assert collect_sorted_rows(validate_ledger(ledger_df, str(tmp_path))) == [
        *(("broken", problem, 1) for problem in sorted(problems)),
        ("twice", "repeated", 2),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine_df.columns == [*ledger_df.columns, "copies", "problems"]
    assert collect_sorted_rows(quarantine_df, "problems") == [
        (problems,),
        (["repeated"],),
    ]


def test_strict_validation_fails_on_bad_amounts_only(spark, tmp_path):
    validate_ledger(
        make_df(spark, [event(None)], "ledger_events"), str(tmp_path), strict=True
    )
    with pytest.raises(BadAmountError):
        ledger_df = make_df(spark, [event("a", amount="abc")], "ledger_events")
        validate_ledger(ledger_df, str(tmp_path), strict=True)


def test_event_price_falls_back_to_latest_valid_quote(spark):
    prices = [
        (10, 1.0),
        (10, 2.0),
        (11, float("nan")),
        (12, 0.0),
        (20.2, 9.0),
        (20.7, 3.0),
    ]
    quotes_df = make_df(
        spark,
        [("DAI", utc_datetime(ts), price) for ts, price in prices],
        "price_quotes",
    )
    ledger = [
        event("before any", 9),
        event("highest on ties", 10, amount=4),
        event("lower case", 30, asset="dai"),
        event("no time", None),
        event("not yet", 20, price="-1", amount="nan"),
        event("own", 30, price="7"),
        event("sub-second", 21, price="nan"),
    ]
    priced_df = with_prices(make_events_df(spark, ledger), quotes_df)
    assert collect_sorted_rows(
        priced_df, "wallet", "price_usd", "price_source", "amount_usd"
    ) == [
        ("before any", None, "none", None),
        ("highest on ties", 2, "quote", 8),
        ("lower case", None, "none", None),
        ("no time", None, "none", None),
        ("not yet", 2, "quote", None),
        ("own", 7, "event", 7),
        ("sub-second", 3, "quote", 3),
    ]
    assert collect_sorted_rows(get_latest_prices(quotes_df)) == [("DAI", 3)]


def test_running_debt_and_repayments_match_fifo_reference(spark):
    ledger = random_ledger(60)
    debts, loans, queues = {}, {}, defaultdict(deque)
    for row in sorted(
        ledger, key=lambda row: (row["epoch_seconds"], row["action"] != "borrow")
    ):
        action = row["action"]
        seconds = row["epoch_seconds"]
        data = row["action_data"]
        amount, queue = (
            Decimal(data["amount"]),
            queues[row["user_wallet"], data["asset_symbol"]],
        )
        if action in ("deposit", "redeemunderlying"):
            continue
        if action == "borrow":
            queue.append(Counter(principal=amount, open=amount, since=seconds))
            loans[row["record_id"]] = queue[-1]
        while action != "borrow" and amount and queue:
            loan, payment = queue[0], min(amount, queue[0]["open"])
            loan.update({action: payment, "open": -payment})
            amount -= payment
            if not loan["open"]:
                queue.popleft()["took"] = seconds - loan["since"]
        debts[row["record_id"]] = sum(loan["open"] for loan in queue)

    excluded_events = [
        event("busy", None, "borrow"),
        event("busy", 0, "borrow", "0"),
        *ledger[:50],
    ]
    events_df = make_events_df(spark, ledger + excluded_events)
    assert (
        dict(collect_sorted_rows(debt.running_debt(events_df), "record_id", "debt"))
        == debts
    )
    matched_df = debt.match_repayments(events_df)
    borrow_times = {record_id: loan["since"] for record_id, loan in loans.items()}
    assert (
        dict(collect_sorted_rows(matched_df, "record_id", "borrowed_at"))
        == borrow_times
    )
    assert collect_sorted_rows(matched_df.drop("wallet", "asset", "borrowed_at")) == [
        (
            record_id,
            loan["principal"],
            loan["repay"],
            loan["liquidationcall"],
            loan.get("took"),
        )
        for record_id, loan in sorted(loans.items())
    ]


def test_action_gaps_handle_duplicate_timestamps(spark):
    ledger = [*random_ledger(60), *[event("busy", 0)] * 11, event("lone")]
    gaps_df = timing.compute_action_gaps(
        make_events_df(spark, [*ledger, event("busy", None)])
    )
    assert collect_sorted_rows(gaps_df) == [
        (wallet, i, utc_datetime(times[i]), times[i] - times[i - 1])
        for wallet, times in group_times_by_wallet(ledger).items()
        for i in range(1, len(times))
    ]


def test_gap_statistics_match_python_reference(spark):
    ledger = random_ledger(60)[:60] + [event("clock", ts) for ts in (0, 7, 14)]
    ledger += [event("tied")] * 2
    expected = []
    for wallet, times in group_times_by_wallet(ledger).items():
        gaps = [later - earlier for earlier, later in zip(times, times[1:])]
        mode = min(statistics.multimode(gaps))
        variation_coeff = (
            statistics.pstdev(gaps) / statistics.mean(gaps) if any(gaps) else None
        )
        gap_stats = (
            statistics.median(gaps),
            max(gaps),
            mode,
            gaps.count(mode) / len(gaps),
        )
        expected.append(pytest.approx((wallet, len(gaps), *gap_stats, variation_coeff)))
    assert (
        collect_sorted_rows(
            timing.compute_gap_statistics(make_events_df(spark, ledger))
        )
        == expected
    )


def test_burst_windows_span_midnight(spark):
    ledger = random_ledger(1_200) + [
        event("night owl", NEW_YEAR_EPOCH + offset) for offset in (-1, 3598, 3599)
    ]
    expected = []
    for wallet, times in group_times_by_wallet(ledger).items():
        counts = {
            start: sum(start <= ts < start + 3600 for ts in times) for start in times
        }
        start = max(counts, key=counts.get)
        expected.append(
            (
                wallet,
                len(times),
                counts[start],
                utc_datetime(start),
                counts[start] / len(times),
            )
        )
    assert (
        collect_sorted_rows(
            timing.find_activity_bursts(make_events_df(spark, ledger + ledger[:50]))
        )
        == expected
    )


def test_seven_day_lookback_includes_both_bounds(spark):
    ledger = [
        *random_ledger(604_800),
        event("never borrowed", action="liquidationcall"),
    ]

    def get_event_ages(action, liquidation):
        wallet_events = [
            row for row in ledger if row["user_wallet"] == liquidation["user_wallet"]
        ]
        times = [
            row["epoch_seconds"] for row in wallet_events if row["action"] == action
        ]
        return [
            liquidation["epoch_seconds"] - ts
            for ts in times
            if ts <= liquidation["epoch_seconds"]
        ]

    def summarize_lookback(liquidation):
        actions = ("borrow", "repay", "deposit", "redeemunderlying")
        counts = [
            sum(age <= 604_800 for age in get_event_ages(action, liquidation))
            for action in actions
        ]
        return (
            liquidation["record_id"],
            *counts,
            min(get_event_ages("borrow", liquidation), default=None),
        )

    summary_df = timing.summarize_pre_liquidation_activity(
        make_events_df(spark, ledger + ledger[:50])
    )
    expected = [
        summarize_lookback(row) for row in ledger if row["action"] == "liquidationcall"
    ]
    assert collect_sorted_rows(summary_df.drop("wallet", "event_time")) == expected
