"""Market-wide activity metrics: exact aggregates and cheaper estimates from mergeable sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    unix_date,
    xxhash64,
)

from ledger_risk.functions.numbers import sum_where
from ledger_risk.ledger.events import action_is, filter_timed_events
from ledger_risk.rules import BORROW, DEPOSIT, LIQUIDATION, REPAY

_VOLUME_ACTIONS = {"deposited": DEPOSIT, "borrowed": BORROW, "repaid": REPAY}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

# The frequent-items sketch has a count error of at most 3.5 * row count / items tracked.
_FREQUENT_ITEM_ERROR = 3.5


def compute_market_totals(priced_records: DataFrame) -> DataFrame:
    """Aggregate USD volumes, liquidations and exact wallet counts by asset and month, with subtotals."""
    month = trunc("event_date", "month").alias("month_start")
    records = filter_timed_events(priced_records).filter("asset IS NOT NULL")
    measures = {
        "liquidations": count_if(action_is(LIQUIDATION)),
        **{
            f"{name}_usd": sum_where(action_is(action), col("amount_usd"))
            for name, action in _VOLUME_ACTIONS.items()
        },
    }
    # Pre-aggregate by wallet so the cube does not expand every event into four rows.
    per_wallet = records.groupBy("asset", month, "wallet").agg(
        count("*").alias("events"),
        *(expr.alias(name) for name, expr in measures.items()),
    )
    grains = lit(["asset_month", "asset", "month", "all"])
    totals = per_wallet.cube("asset", "month_start").agg(
        get(grains, grouping_id().cast("int")).alias("grain"),
        F.sum("events").alias("events"),
        count_distinct("wallet").alias("wallets"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return totals.select(
        "grain", "asset", "month_start", "events", "wallets", *measures
    )


def compute_hourly_activity(events: DataFrame) -> DataFrame:
    """Aggregate events, liquidations and volumes by asset and UTC hour. Supports streaming input."""
    hour = F.expr("timestamp_seconds(seconds - seconds % 3600)").alias("hour_start")
    volumes = [
        sum_where(action_is(action), col("amount")).alias(name)
        for name, action in _VOLUME_ACTIONS.items()
    ]
    liquidations = count_if(action_is(LIQUIDATION)).alias("liquidations")
    per_hour = filter_timed_events(events).groupBy(hour, "asset")
    return per_hour.agg(count("*").alias("events"), liquidations, *volumes)


def estimate_active_wallets(events: DataFrame) -> DataFrame:
    """Estimate distinct wallets per network for each day and over the trailing 30 days.

    Events are scanned once to build daily HyperLogLog sketches, which are merged for the 30-day count.
    """
    # Hash first so that an empty-string wallet is counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("wallet"), _DISTINCT_SKETCH_BITS)
    daily_sketches = (
        filter_timed_events(events)
        .filter("network IS NOT NULL")
        .groupBy("network", "event_date")
        .agg(count("*").alias("events"), sketch.alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("network")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-29, 0)
    )
    return daily_sketches.select(
        "network",
        "event_date",
        "events",
        hll_sketch_estimate("sketch").alias("wallets_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "wallets_30d"
        ),
    )


def estimate_amount_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per asset and action."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "amount", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(probabilities)
    ]
    valid_events = events.dropna(subset=["asset", "action", "amount"])
    return valid_events.groupBy("asset", "action").agg(
        count("*").alias("events"), *quantile_cols
    )


def estimate_busiest_wallets(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find each day's heavy-hitter wallets with a top-k sketch, without shuffling per-wallet counts.

    Returns every wallet with at least `min_share` of a day's events, and none with less than half
    that share. The count error is less than `min_share / 4` of the day's events.
    """
    max_error = min_share / 4
    max_items_tracked = int(_FREQUENT_ITEM_ERROR / max_error) + 1
    top_k = F.expr(
        f"approx_top_k(wallet, {int(2 / min_share)}, {max_items_tracked})"
    ).alias("busiest")
    daily_top_k = (
        filter_timed_events(events)
        .groupBy("event_date")
        .agg(count("*").alias("day_events"), top_k)
    )
    candidates = daily_top_k.select(
        "event_date",
        inline("busiest").alias("wallet", "estimated_events"),
        "day_events",
    )
    return candidates.filter(
        col("estimated_events") >= col("day_events") * (min_share - max_error)
    )
