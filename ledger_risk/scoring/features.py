"""Compute the 13 behaviour features for each wallet.

Events are first reduced to partial aggregates: one fixed-width row per wallet, action and month,
with active days stored as a bitmask. Aggregation is map-side, so each task shuffles only a few
rows even for a heavily skewed wallet. Partial aggregates are mergeable, which lets batch scoring,
monthly history, incremental refresh and streaming share one definition of the features.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    trunc,
    zeroifnull,
)

from ledger_risk.rules import BORROW, DEPOSIT, LIQUIDATION, REPAY

WALLET_KEYS = ("wallet",)

# Added inside the logarithm, so a single action type yields an entropy slightly below 0.
ENTROPY_EPSILON = 1e-9

# Maps each partial aggregate column to the aggregate function that merges it.
Measures = Mapping[str, Callable[[str], Column]]

PARTIAL_AGG_MEASURES: Measures = {
    "events": F.sum,
    "timed_events": F.sum,
    "amount": F.sum,
    "first_second": F.min,
    "last_second": F.max,
}


def preaggregate_events(
    events: DataFrame, keys: Sequence[str] = WALLET_KEYS, *extra: Column
) -> DataFrame:
    """Pre-aggregate events by key, action and month, including any `extra` aggregates."""
    month = trunc("event_date", "month").alias("month_start")
    return events.groupBy(*keys, "action", month).agg(
        count("*").alias("events"),
        count("seconds").alias("timed_events"),
        F.sum("amount").alias("amount"),
        F.min("seconds").alias("first_second"),
        F.max("seconds").alias("last_second"),
        F.expr("bit_or(shiftleft(1, dayofmonth(event_date) - 1))").alias("day_mask"),
        *extra,
    )


def _build_merge_exprs(measures: Measures | None) -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in (measures or {}).items()]


def merge_measure_exprs(extra: Measures | None = None) -> list[Column]:
    """Build aggregate expressions that merge `PARTIAL_AGG_MEASURES` and any `extra` measures."""
    return _build_merge_exprs(PARTIAL_AGG_MEASURES) + _build_merge_exprs(extra)


def with_new_days(
    partial_aggs: DataFrame, keys: Sequence[str] = WALLET_KEYS
) -> DataFrame:
    """Add `new_days`, which counts each active day in only one row per key so it can be summed.

    The result is partitioned by key, which downstream steps reuse without another shuffle.
    """
    month_window = Window.partitionBy(*keys, "month_start").orderBy("action")
    seen_mask = bit_or("day_mask").over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_mask = col("day_mask").bitwiseAND(bitwise_not(zeroifnull(seen_mask)))
    return partial_aggs.repartition(*keys).withColumn(
        "new_days", zeroifnull(bit_count(new_mask))
    )


def _sum_for_actions_sql(measure: str, *actions: str) -> str:
    action_literals = ", ".join(map(repr, actions))
    return f"zeroifnull(sum({measure}) FILTER (WHERE action IN ({action_literals})))"


def _safe_divide_sql(numerator: str, divisor: str) -> str:
    """Build a SQL division that yields 0 if the divisor is not positive or the result is NaN."""
    return f"if({divisor} > 0, nanvl(({numerator}) / ({divisor}), 0), 0)"


def features_from_totals(
    totals: DataFrame,
    keys: Sequence[str] = WALLET_KEYS,
    liquidation_actions: Sequence[str] = (LIQUIDATION,),
    extra: Measures | None = None,
) -> DataFrame:
    """Compute features from one row of merged measures and `new_days` per key and action."""
    deposited, borrowed, repaid = (
        _sum_for_actions_sql("amount", action) for action in (DEPOSIT, BORROW, REPAY)
    )
    # Gaps between consecutive events sum to the total time span, so their mean needs no sort.
    time_span = "max(last_second) - min(first_second)"
    gap_count = "sum(timed_events) - 1"
    feature_exprs = {
        "num_deposits": _sum_for_actions_sql("events", DEPOSIT),
        "total_deposited": deposited,
        "num_borrows": _sum_for_actions_sql("events", BORROW),
        "total_borrowed": borrowed,
        "num_repays": _sum_for_actions_sql("events", REPAY),
        "total_repaid": repaid,
        "repay_ratio": _safe_divide_sql(repaid, borrowed),
        "num_liquidations": _sum_for_actions_sql("events", *liquidation_actions),
        "borrow_to_deposit_ratio": _safe_divide_sql(borrowed, deposited),
        "num_actions": "sum(events)",
        "avg_time_between_actions": _safe_divide_sql(time_span, gap_count),
        "distinct_days_active": "sum(new_days)",
        "action_entropy": f"zeroifnull(sum(-share * log2(share + {ENTROPY_EPSILON})))",
        "action_kinds": "count(action)",
    }
    action_count = F.expr("if(action IS NULL, NULL, events)")
    share = action_count / F.sum(action_count).over(Window.partitionBy(*keys))
    columns = [F.expr(f"{expr} AS {name}") for name, expr in feature_exprs.items()]
    return (
        totals.withColumn("share", share)
        .groupBy(*keys)
        .agg(*columns, *_build_merge_exprs(extra))
    )


def features_from_partial_aggs(
    partial_aggs: DataFrame,
    keys: Sequence[str] = WALLET_KEYS,
    liquidation_actions: Sequence[str] = (LIQUIDATION,),
    extra: Measures | None = None,
) -> DataFrame:
    """Compute features and `extra` measures per key from merged or unmerged partial aggregates."""
    grouped = with_new_days(partial_aggs, keys).groupBy(*keys, "action")
    totals = grouped.agg(
        *merge_measure_exprs(extra), F.sum("new_days").alias("new_days")
    )
    return features_from_totals(totals, keys, liquidation_actions, extra)


def wallet_features(
    events: DataFrame,
    keys: Sequence[str] = WALLET_KEYS,
    liquidation_actions: Sequence[str] = (LIQUIDATION,),
    counters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per wallet with its 13 non-null features and `action_kinds`.

    Amounts are summed across assets without conversion. Events with a null action are excluded
    from the entropy, and those with a null timestamp from time gaps and active days; both still
    count towards `num_actions`.

    Args:
        events: Output of `clean_events`.
        keys: Grouping columns; add more to compute a wallet's features at a finer grain.
        liquidation_actions: Actions that `num_liquidations` counts.
        counters: Additional output columns, each counting the events that match a condition.
    """
    counters = counters or {}
    count_exprs = [
        count_if(condition).alias(name) for name, condition in counters.items()
    ]
    partial_aggs = preaggregate_events(events, keys, *count_exprs)
    return features_from_partial_aggs(
        partial_aggs, keys, liquidation_actions, dict.fromkeys(counters, F.sum)
    )
