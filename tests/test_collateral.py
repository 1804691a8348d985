"""Tests for daily loan-to-value: edge-case results, query plan and partitioning."""

from datetime import date

import pytest

from ledger_risk.functions.times import DAY
from ledger_risk.ledger import collateral
from tests.builders import (
    NEW_YEAR_EPOCH,
    event,
    make_events_df,
    make_df,
    utc_datetime,
    collect_sorted_rows,
)


def day_to_epoch(day_offset):
    return NEW_YEAR_EPOCH + day_offset * DAY


def compute_loan_to_value(spark, events, *quotes):
    rows = [
        (asset, utc_datetime(day_to_epoch(day)), price) for asset, day, price in quotes
    ]
    prices_df = make_df(spark, rows, "price_quotes")
    return collateral.daily_loan_to_value(make_events_df(spark, events), prices_df)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_balances_and_prices_are_forward_filled_across_months(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    events = [
        event("a", day_to_epoch(-40), "deposit", 10),
        event("a", day_to_epoch(30), "borrow", 5),
        event("a", day_to_epoch(30), "deposit", 10),
        event("a", day_to_epoch(59), "redeemunderlying", "1e30"),
        event("a", day_to_epoch(60), "repay", 9),
        event("", day_to_epoch(0), "borrow", 1, asset="LATE"),
        event("", day_to_epoch(1), "deposit", 4, asset="LATE"),
        event("", day_to_epoch(31), "deposit", asset="NEVER"),
        event("saver", day_to_epoch(0)),
    ]
    ignored_events = [
        event(None, action="borrow"),
        event("a", None, "borrow"),
        event("a", action="borrow", asset=None),
        event("a", action="borrow", amount=None),
        event("a", action=None),
    ]
    quotes = [("DAI", 30, 1.0), ("DAI", 31, 2.0), ("LATE", 59, 3.0), ("DAI", 130, 4.0)]
    assert collect_sorted_rows(
        compute_loan_to_value(
            spark, events * 2 + ignored_events, *quotes, ("DAI", 40, None)
        )
    ) == [
        (date(2024, 1, 31), "", 0, 0, 1, None),
        (date(2024, 1, 31), "a", 5, 20, 0, 0.25),
        (date(2024, 2, 1), "", 0, 0, 2, None),
        (date(2024, 2, 1), "a", 10, 40, 0, 0.25),
        (date(2024, 2, 29), "", 3, 12, 1, 0.25),
        (date(2024, 2, 29), "a", 10, 0, 0, None),
        (date(2024, 5, 10), "", 3, 12, 1, 0.25),
    ]


def test_returns_no_rows_without_quotes(spark):
    assert (
        collect_sorted_rows(compute_loan_to_value(spark, [event("a", action="borrow")]))
        == []
    )


def test_daily_aggregation_avoids_shuffle_and_scales_partition_count(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(collateral, "_POSITIONS_PER_TASK", 100, raising=False)
    events = [event(str(index), action="borrow") for index in range(50)]
    result_df = compute_loan_to_value(
        spark, events, *(("DAI", day, 1.0) for day in range(31))
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    post_explode_plan = plan[: plan.index("Generate")]
    assert not [
        operator
        for operator in ("Exchange", "Sort", "ObjectHashAggregate")
        if operator in post_explode_plan
    ]
    assert result_df.rdd.getNumPartitions() == 16
