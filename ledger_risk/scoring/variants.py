"""Scoring variants with alternative weights, populations, units and outlier handling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from ledger_risk.functions.numbers import is_finite
from ledger_risk.operators.quantiles import rank_values, value_at_position
from ledger_risk.rules import FEATURES
from ledger_risk.scoring.features import wallet_features
from ledger_risk.scoring.scale import (
    RAW_SCORE,
    Population,
    rescale_within_groups,
    score_within_groups,
)
from ledger_risk.sources.scratch import checkpoint


def weight_profile_scores(population: Population, profiles: DataFrame) -> DataFrame:
    """Score every wallet under each weight profile and compute the change from its default score.

    `profiles` has the columns `profile`, `feature` and `weight`. Missing or non-finite weights
    default to 0, and unknown features are ignored.
    """
    is_valid = col("feature").isin(*FEATURES) & is_finite(col("weight"))
    # Map invalid rows to a zero weight so that a profile with no valid rows is not dropped.
    weights = profiles.select(
        "profile",
        when(is_valid, col("feature")).otherwise(FEATURES[0]).alias("feature"),
        when(is_valid, col("weight")).otherwise(0.0).alias("weight"),
    )
    wallets = population.normalized.withColumnRenamed("credit_score", "default_score")
    raw_scores = (
        wallets.unpivot(["wallet", "default_score"], list(FEATURES), "feature", "value")
        .join(weights, "feature")
        .groupBy("profile", "wallet", "default_score")
        .agg(F.sum(col("value") * col("weight")).alias(RAW_SCORE))
    )
    return rescale_within_groups(checkpoint(raw_scores), ["profile"]).selectExpr(
        "profile",
        "wallet",
        "credit_score",
        "credit_score - default_score AS score_change",
    )


def protocol_scores(events: DataFrame) -> DataFrame:
    """Score wallets separately within each network and protocol."""
    group_cols = ["network", "protocol"]
    features = checkpoint(
        wallet_features(events.dropna(subset=group_cols), [*group_cols, "wallet"])
    )
    return score_within_groups(features, group_cols).select(
        *group_cols, "wallet", "credit_score", "num_actions", "population"
    )


def clipped_scores(population: Population, percentile: int = 99) -> DataFrame:
    """Rescore with each feature capped at its exact percentile, keeping the default score too.

    Without a cap, a single outlier pushes all other wallets' scaled features toward 0.
    """
    cap_rank = -(-population.features.count() * percentile // 100)
    feature_values = population.features.unpivot([], list(FEATURES), "feature", "value")
    caps = (
        rank_values(feature_values, ["feature"])
        .groupBy("feature")
        .agg(value_at_position(lit(cap_rank)))
    )
    capped_df = population.scored.withColumnRenamed(
        "credit_score", "default_score"
    ).withColumns(
        {feature: least(feature, lit(cap)) for feature, cap in caps.collect()}
    )
    rescored_df = Population.of(capped_df, population.scale.weights).scored
    return rescored_df.select("wallet", "credit_score", "default_score")


def usd_scores(priced_events: DataFrame) -> DataFrame:
    """Score wallets on USD values, which unlike raw amounts can be summed across assets."""
    usd_events = priced_events.withColumn("amount", col("amount_usd"))
    counters = {"unpriced_rows": col("price_usd").isNull()}
    scored_df = Population.of(wallet_features(usd_events, counters=counters)).scored
    total_cols = ["total_deposited", "total_borrowed", "total_repaid"]
    return scored_df.select("wallet", *total_cols, "unpriced_rows", "credit_score")
