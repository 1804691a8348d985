"""Backtest scores computed at a cutoff against subsequent liquidations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
)

from ledger_risk.ledger.events import action_is
from ledger_risk.operators.ordered import OrderedRows, running_sum
from ledger_risk.rules import FEATURES, LIQUIDATION
from ledger_risk.scoring.features import wallet_features
from ledger_risk.scoring.reports import all_bands, band
from ledger_risk.scoring.scale import Population
from ledger_risk.sources.scratch import checkpoint

# Round signals to this many decimals so that floating-point summation error does not break ties.
_COMPARISON_DECIMALS = 6


def with_outcome(wallets: DataFrame, later_events: DataFrame) -> DataFrame:
    """Add a `liquidated_later` label, true if the wallet has a liquidation in `later_events`."""
    liquidated = later_events.filter(action_is(LIQUIDATION)).select("wallet").distinct()
    labelled = wallets.join(
        liquidated.withColumn("liquidated_later", lit(True)), "wallet", "left"
    )
    return labelled.fillna({"liquidated_later": False})


def build_backtest_population(events: DataFrame, cutoff: datetime) -> Population:
    """Return pre-cutoff borrowers with their features as of `cutoff` and `liquidated_later`.

    The scale is fitted on all wallets active before the cutoff, including non-borrowers.
    """
    pre_cutoff = Population.of(
        wallet_features(events.filter(col("event_time") < cutoff))
    )
    later_events = events.filter(col("event_time") >= cutoff)
    borrowers = with_outcome(
        pre_cutoff.features.filter("num_borrows > 0"), later_events
    )
    return Population(borrowers, pre_cutoff.scale)


def count_outcomes(borrowers: DataFrame, group_col: str) -> DataFrame:
    """Count total `borrowers` and subsequently `liquidated` borrowers per group."""
    return borrowers.groupBy(group_col).agg(
        count("*").alias("borrowers"), count_if("liquidated_later").alias("liquidated")
    )


def liquidation_rate_by_band(borrowers: Population) -> DataFrame:
    """Compute the liquidation rate in all ten bands from `build_backtest_population` output."""
    counts = count_outcomes(borrowers.scored.select(band(), "liquidated_later"), "band")
    bands = (
        all_bands(counts.sparkSession).join(broadcast(counts), "band", "left").fillna(0)
    )
    rate = try_divide("liquidated", "borrowers")
    return bands.withColumn("liquidation_rate", rate).orderBy("band")


def compute_separation_metrics(borrowers: Population) -> DataFrame:
    """Compute the exact AUC and Kolmogorov-Smirnov statistic for the score and each feature.

    `auc` is the probability that a subsequently liquidated borrower has a higher value than a
    non-liquidated one. It uses cumulative counts over distinct values to avoid a pairwise join.
    """
    signals = ["credit_score", *FEATURES]
    scored = checkpoint(borrowers.scored.select("liquidated_later", *signals))
    is_liquidated = col("liquidated_later")
    class_counts = [
        count_if(is_liquidated).alias("liquidated"),
        count_if(~is_liquidated).alias("others"),
    ]
    value_counts = (
        scored.unpivot("liquidated_later", signals, "signal", "value")
        .groupBy("signal", F.round("value", _COMPARISON_DECIMALS).alias("value"))
        .agg(
            count_if(is_liquidated).alias("hits"),
            count_if(~is_liquidated).alias("misses"),
        )
    )
    cumulative_counts = OrderedRows.of(value_counts, ["signal"], ["value"]).running(
        hits_so_far=running_sum("hits"), misses_so_far=running_sum("misses")
    )
    totals = scored.agg(*class_counts).select(
        explode(lit(signals)).alias("signal"), "*"
    )
    metrics = (
        cumulative_counts.rows.join(
            broadcast(totals.filter("liquidated > 0 AND others > 0")), "signal"
        )
        .groupBy("signal")
        .agg(
            expr(
                "sum(hits / liquidated * (misses_so_far - misses / 2) / others) AS auc"
            ),
            expr("max(abs(hits_so_far / liquidated - misses_so_far / others)) AS ks"),
        )
    )
    return totals.join(broadcast(metrics), "signal", "left")
