"""Daily loan-to-value ratios: borrowers' debt relative to their collateral at closing prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    explode,
    expr,
    get,
    greatest,
    last,
    last_day,
    lead,
    least,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    transform,
    trunc,
    try_divide,
    when,
)

from ledger_risk.functions.numbers import exact_quantity, sum_where
from ledger_risk.functions.times import utc_date
from ledger_risk.ledger.events import action_is, dedupe_records, filter_timed_events
from ledger_risk.ledger.prices import get_closing_prices
from ledger_risk.operators.lookup import lookup_join
from ledger_risk.operators.ordered import OrderedRows, running_min, running_sum
from ledger_risk.rules import BORROW, DEPOSIT, LIQUIDATION, REDEEM, REPAY
from ledger_risk.session import get_shuffle_partitions
from ledger_risk.sources.scratch import checkpoint

# Protocols encode a full withdrawal as a very large sentinel amount.
_FULL_BALANCE_AMOUNT = 1e18

# Balances carry forward to days without events, so ledger size is a poor predictor of the number of
# daily positions. Each task aggregates about this many, which takes tens of megabytes.
_POSITIONS_PER_TASK = 250_000

_ACCOUNT_KEY = ("wallet", "asset", "is_debt")
_EVENT_ORDER = ("seconds", "is_decrease", "record_id")


def _compute_closing_balances(events: DataFrame) -> DataFrame:
    """Compute each account's closing debt or collateral balance (`held`) for each `day` with events.

    Balances are floored at 0, which is equivalent to the running sum of changes minus its running
    minimum (capped at 0). A full withdrawal resets the running minimum to the current sum.
    """
    debt_actions = (BORROW, REPAY, LIQUIDATION)
    quantity = exact_quantity(col("action_data.amount"))
    is_full_withdrawal = (
        action_is(REDEEM) & quantity.isNull() & (col("amount") >= _FULL_BALANCE_AMOUNT)
    )
    balance_changes = dedupe_records(
        filter_timed_events(events)
        .filter(action_is(DEPOSIT, REDEEM, *debt_actions))
        .dropna(subset="asset"),
        *(
            "wallet",
            "asset",
            "seconds",
            quantity.alias("quantity"),
            is_full_withdrawal.alias("empties"),
        ),
        action_is(*debt_actions).alias("is_debt"),
        (~action_is(BORROW, DEPOSIT)).alias("is_decrease"),
    ).filter("quantity IS NOT NULL OR empties")
    running_totals = OrderedRows.of(
        balance_changes, _ACCOUNT_KEY, _EVENT_ORDER
    ).running(
        total=running_sum(expr("if(is_decrease, -quantity, quantity)")),
        emptied=running_sum(col("empties").cast("int")),
    )
    history = running_totals.running(
        lowest=running_min(expr("struct(-emptied AS age, total)"))
    ).rows
    baseline = expr("if(emptied > 0, lowest.total, least(lowest.total, 0))")
    closing_balance = max_by(
        (col("total") - baseline).cast("double"), struct(*_EVENT_ORDER)
    )
    day = utc_date(col("seconds")).alias("day")
    return history.groupBy(*_ACCOUNT_KEY, day).agg(closing_balance.alias("held"))


def _next_event_day(*keys: str) -> Column:
    return lead("day").over(Window.partitionBy(*keys).orderBy("day"))


def _dates_in_interval(dates: Sequence[date], since: Column) -> Column:
    """Explode to one row for each of `dates` in [`since`, `until`). A null `until` is open-ended."""
    date_array = lit(list(dates)).cast("array<date>")
    until = col("until")
    return explode(
        F.filter(date_array, lambda d: (d >= since) & (until.isNull() | (d < until)))
    )


def _build_position_intervals(events: DataFrame) -> DataFrame:
    """Return each borrower's `debt` and `collateral` per asset, valid over [`day`, `until`).

    Both balances share a row, so the intervals for a wallet and asset never overlap.
    """
    running_window = Window.partitionBy("wallet", "asset").orderBy("day")

    def forward_fill_balance(condition: Column) -> Column:
        return last(when(condition, col("held")), ignorenulls=True).over(running_window)

    balances = _compute_closing_balances(events).repartition(
        get_shuffle_partitions(events.sparkSession), "wallet"
    )
    intervals = balances.select(
        *("wallet", "asset", "day", _next_event_day("wallet", "asset").alias("until")),
        forward_fill_balance(col("is_debt")).alias("debt"),
        forward_fill_balance(~col("is_debt")).alias("collateral"),
        bool_or("is_debt").over(Window.partitionBy("wallet")).alias("borrows"),
    )
    return intervals.filter("borrows AND (debt > 0 OR collateral > 0)").drop("borrows")


def _split_intervals_by_month(spans: DataFrame, days: Sequence[date]) -> DataFrame:
    """Split intervals into one row per `month` in `days`, with a start `day` and `length` in days."""
    months = sorted({day.replace(day=1) for day in days if day})
    month = col("month")
    start = greatest("day", month)
    end = least("until", add_months(month, 1))
    return (
        spans.withColumn("month", _dates_in_interval(months, trunc("day", "month")))
        .withColumns({"day": start, "length": datediff(end, start)})
        .filter("length > 0")
        .drop("until")
    )


def _collect_monthly_prices(
    closing_prices: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build a daily `prices` array per asset and `month`; null for dates unpriced or not in `days`."""
    price_intervals = closing_prices.withColumn("until", _next_event_day("asset"))
    daily_prices = price_intervals.withColumn(
        "value_date", _dates_in_interval(days, col("day"))
    )
    price_by_date = map_from_entries(collect_list(struct("value_date", "price_usd")))
    month_dates = sequence("month", last_day("month"))
    return (
        daily_prices.groupBy("asset", trunc("value_date", "month").alias("month"))
        .agg(price_by_date.alias("by_date"))
        .select(
            "asset",
            "month",
            transform(month_dates, lambda d: col("by_date")[d]).alias("prices"),
        )
    )


def _expand_daily_positions(spans: DataFrame, closing_prices: DataFrame) -> DataFrame:
    """Expand checkpointed `spans` to one row per `value_date` with quotes, adding `price_usd`.

    Intervals are joined to prices and shuffled at monthly grain. They are exploded into days only
    after repartitioning by wallet and `month`, so aggregating by wallet needs no further sort or
    shuffle.
    """
    days = sorted(day for (day,) in closing_prices.select("day").distinct().collect())
    monthly_intervals = _split_intervals_by_month(spans, days)
    num_positions = monthly_intervals.selectExpr("zeroifnull(sum(length))").first()[0]
    num_partitions = max(
        get_shuffle_partitions(spans.sparkSession),
        num_positions // _POSITIONS_PER_TASK + 1,
    )
    return (
        lookup_join(
            monthly_intervals,
            _collect_monthly_prices(closing_prices, days),
            ["asset", "month"],
            "left",
        )
        .withColumn("prices", F.slice("prices", dayofmonth("day"), "length"))
        .repartition(num_partitions, "wallet", "month")
        .withColumn("n", explode(sequence(lit(0), col("length") - 1)))
        .withColumns(
            {"value_date": date_add("day", "n"), "price_usd": get("prices", "n")}
        )
        .filter(col("value_date").isin(days))
    )


def daily_loan_to_value(events: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each indebted wallet's closing debt and collateral in USD for each day with quotes.

    Assets with no quote yet are excluded from the totals and counted in `unpriced_assets`.
    `loan_to_value` is debt divided by collateral, or null without collateral. Balances are
    aggregated to daily grain before partitioning by wallet, which limits skew from busy wallets.
    """
    closing_prices = checkpoint(get_closing_prices(quotes))
    debt = col("debt")
    collateral = col("collateral")
    price = col("price_usd")
    return (
        _expand_daily_positions(
            checkpoint(_build_position_intervals(events)), closing_prices
        )
        .groupBy("month", "value_date", "wallet")
        .agg(
            bool_or(debt > 0).alias("in_debt"),
            sum_where(debt > 0, debt * price).alias("debt_usd"),
            sum_where(collateral > 0, collateral * price).alias("collateral_usd"),
            count_if(price.isNull()).alias("unpriced_assets"),
        )
        .filter("in_debt")
        .drop("month", "in_debt")
        .withColumn("loan_to_value", try_divide("debt_usd", "collateral_usd"))
    )
