"""Queries that compute features and scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledger_risk.ledger.prices import with_prices
from ledger_risk.plans.inputs import (
    DEFAULT_CUTOFF,
    load_events,
    load_feeds,
    load_population,
)
from ledger_risk.rules import FEATURES
from ledger_risk.scoring import features, feed_scores, history, variants
from ledger_risk.scoring.scale import Population, ScoreScale
from ledger_risk.sources.csv_files import write_scores
from ledger_risk.sources.scratch import new_scratch_path
from ledger_risk.sources.tables import read_table


def wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 behaviour features for each wallet."""
    return features.wallet_features(load_events(spark, data_dir)).select(
        "wallet", *FEATURES
    )


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min-max scaling range of each feature and of the raw score."""
    return load_population(spark, data_dir).scale.range_table(spark)


def normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's features normalized to [0, 1], along with their weighted sum."""
    return load_population(spark, data_dir).normalized.drop("credit_score")


def credit_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each wallet from 0 to 1000 relative to the population and write the result as CSV."""
    scores = load_population(spark, data_dir).scores
    write_scores(scores, f"{output_dir or new_scratch_path(spark, 'scores')}/scores")
    return scores


def feed_wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 behaviour features for each listed wallet from the explorer feeds."""
    return feed_scores.compute_feed_features(*load_feeds(spark, data_dir)).select(
        "wallet", *FEATURES
    )


def feeds_to_scores_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default feed scores with corrected ones that count repayments and liquidations."""
    return feed_scores.compare_corrected_scores(*load_feeds(spark, data_dir))


def listed_wallet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger score and the feed score for each listed wallet."""
    screened_records, wallet_list = load_feeds(spark, data_dir)
    return feed_scores.listed_wallet_scores(
        wallet_list,
        load_population(spark, data_dir).scores,
        Population.of(
            feed_scores.compute_feed_features(screened_records, wallet_list)
        ).scores,
    )


def cross_source_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one score per wallet from its combined ledger history and explorer feeds."""
    events = load_events(spark, data_dir)
    return feed_scores.cross_source_scores(events, *load_feeds(spark, data_dir))


def weight_profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all wallets under each stored weight profile and compare with the default weights."""
    profiles = read_table(spark, data_dir, "weight_profiles")
    return variants.weight_profile_scores(load_population(spark, data_dir), profiles)


def protocol_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets separately within each network and protocol."""
    return variants.protocol_scores(load_events(spark, data_dir))


def clipped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets with each feature clipped at its 99th percentile."""
    return variants.clipped_scores(load_population(spark, data_dir))


def usd_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets using USD values instead of mixed-asset amounts."""
    quotes = read_table(spark, data_dir, "price_quotes")
    return variants.usd_scores(with_prices(load_events(spark, data_dir), quotes))


def frozen_scale_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score current features using a saved scale fitted on rows ingested before the cutoff."""
    path = f"{output_dir or new_scratch_path(spark, 'scale')}/scale"
    load_population(spark, data_dir, ingested_before=cutoff).scale.save(spark, path)
    counters = {"early_rows": col("ingested_at") < cutoff}
    current_features = features.wallet_features(
        load_events(spark, data_dir), counters=counters
    )
    scored = Population(current_features, ScoreScale.load(spark, path)).scored
    return scored.selectExpr("wallet", "credit_score", "early_rows = 0 AS is_new")


def monthly_score_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each wallet's month-end scores to a table partitioned by month and read it back."""
    path = f"{output_dir or new_scratch_path(spark, 'history')}/history"
    history.write_history(
        history.compute_score_history(load_events(spark, data_dir)), path
    )
    return history.read_history(spark, path)
