"""Wallet timing metrics: inter-event gaps, activity bursts and pre-liquidation activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from ledger_risk.functions.times import DAY, HOUR, WEEK, period_number
from ledger_risk.ledger.events import action_is, dedupe_records, filter_timed_events
from ledger_risk.operators.ordered import OrderedRows, running_max, running_sum
from ledger_risk.operators.quantiles import exact_median
from ledger_risk.rules import BORROW, DEPOSIT, LIQUIDATION, REDEEM, REPAY

_LOOKBACK_COUNTS = {
    "borrows": BORROW,
    "repays": REPAY,
    "deposits": DEPOSIT,
    "redeems": REDEEM,
}


def compute_action_gaps(events: DataFrame) -> DataFrame:
    """Compute the seconds between each wallet's consecutive timestamped events; ties give 0."""
    ordered = OrderedRows.of(
        filter_timed_events(events).select("wallet", "seconds"), ["wallet"], ["seconds"]
    )
    history = ordered.running(
        gap_number=running_sum(lit(1)).before_row(),
        previous=running_max("seconds").before_row(),
    )
    return history.rows.filter("gap_number > 0").select(
        "wallet",
        "gap_number",
        timestamp_seconds("seconds").alias("event_time"),
        (col("seconds") - col("previous")).alias("gap_seconds"),
    )


def compute_gap_statistics(events: DataFrame) -> DataFrame:
    """Compute the median, maximum, mode and coefficient of variation of each wallet's gaps."""
    grouped_gaps = compute_action_gaps(events).groupBy(
        "wallet", col("gap_seconds").alias("value")
    )
    histogram = grouped_gaps.agg(count("*").alias("copies"))
    # Gaps sum to less than 10^10 seconds, so a wallet has at most 141,422 distinct gap values.
    wallet_window = Window.partitionBy("wallet")
    gap = col("value")
    frequency = col("copies")
    gap_count = col("gaps")
    ranked = histogram.withColumns(
        {
            "last_position": F.sum(frequency).over(wallet_window.orderBy(gap)),
            "gaps": F.sum(frequency).over(wallet_window),
            "mean": F.sum(gap * frequency).over(wallet_window)
            / F.sum(frequency).over(wallet_window),
        }
    )
    stddev = sqrt(F.sum(F.pow(gap - col("mean"), 2) * frequency) / gap_count)
    return ranked.groupBy("wallet", "gaps").agg(
        exact_median(gap_count).alias("median_gap"),
        F.max(gap).alias("max_gap"),
        max_by(gap, struct(frequency, -gap)).alias("usual_gap"),
        (F.max(frequency) / gap_count).alias("usual_share"),
        try_divide(stddev, F.max("mean")).alias("variation"),
    )


def find_activity_bursts(events: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Find each wallet's busiest sliding window starting at an event, ignoring duplicate records."""
    # Partition each wallet's events into periods that overlap by one window. With one row per
    # second, partition size is bounded by the period length, even for heavily skewed wallets.
    period = max(DAY, window_seconds)
    seconds = col("seconds")
    periods = sequence(
        period_number(seconds - window_seconds + 1, period),
        period_number(seconds, period),
    )
    records = dedupe_records(filter_timed_events(events), "wallet", "seconds")
    per_second = records.groupBy("wallet", "seconds").agg(count("*").alias("events"))
    period_window = Window.partitionBy("wallet", "period").orderBy(seconds)
    count_to_end = F.sum("events").over(
        period_window.rangeBetween(Window.unboundedPreceding, window_seconds - 1)
    )
    count_before_start = F.sum("events").over(period_window) - col("events")
    window_counts = (
        per_second.withColumn("period", explode(periods))
        .withColumn("in_span", count_to_end - count_before_start)
        .filter(col("period") == period_number(seconds, period))
    )
    peak_start = max_by(seconds, struct("in_span", -seconds))
    return window_counts.groupBy("wallet").agg(
        F.sum("events").alias("events"),
        F.max("in_span").alias("peak_events"),
        timestamp_seconds(peak_start).alias("peak_start"),
        (F.max("in_span") / F.sum("events")).alias("peak_share"),
    )


def summarize_pre_liquidation_activity(
    events: DataFrame, lookback: int = WEEK
) -> DataFrame:
    """Summarize wallet activity in the `lookback` seconds up to each liquidation, bounds inclusive.

    To avoid a range join, each event emits +1 when it occurs and -1 when it leaves the lookback
    window. Each liquidation then reads the running sums of these deltas.
    """
    relevant_events = filter_timed_events(events).filter(
        action_is(LIQUIDATION, *_LOOKBACK_COUNTS.values())
    )
    is_liquidation = action_is(LIQUIDATION)
    delta_values = when(is_liquidation, lit([0])).otherwise(lit([1, -1]))
    expiry_offset = when(col("step") < 0, lookback + 1).otherwise(0)
    deltas = (
        dedupe_records(relevant_events, "wallet", "seconds", "action")
        .withColumn("record_id", when(is_liquidation, col("record_id")))
        .withColumn("step", explode(delta_values))
        .withColumns(
            {"moment": col("seconds") + expiry_offset, "is_liquidation": is_liquidation}
        )
    )
    running_counts = {
        name: running_sum(when(action_is(action), col("step")))
        for name, action in _LOOKBACK_COUNTS.items()
    }
    history = OrderedRows.of(deltas, ["wallet"], ["moment", "is_liquidation"]).running(
        last_borrow=running_max(when(action_is(BORROW), col("seconds"))),
        **running_counts,
    )
    return history.rows.filter("is_liquidation").select(
        "record_id",
        "wallet",
        timestamp_seconds("seconds").alias("event_time"),
        *running_counts,
        (col("seconds") - col("last_borrow")).alias("seconds_since_borrow"),
    )
