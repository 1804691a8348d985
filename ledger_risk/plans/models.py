"""Queries that train and apply models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledger_risk.models import behaviour, bots, liquidations, weights
from ledger_risk.plans.inputs import DEFAULT_CUTOFF, load_events
from ledger_risk.scoring.backtest import build_backtest_population, with_outcome
from ledger_risk.scoring.features import wallet_features
from ledger_risk.sources.scratch import new_scratch_path
from ledger_risk.sources.tables import read_table


def _load_behaviour_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.build_behaviour_vectors(
        wallet_features(load_events(spark, data_dir))
    )


def wallet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wallets into six behavioural segments using unsupervised clustering."""
    return behaviour.segment_wallets(_load_behaviour_vectors(spark, data_dir))


def anomalous_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each wallet's behaviour."""
    return behaviour.score_anomalies(_load_behaviour_vectors(spark, data_dir))


def similar_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each wallet's five nearest neighbours by behaviour."""
    return behaviour.find_similar_wallets(_load_behaviour_vectors(spark, data_dir))


def learned_weights(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit the 13 score weights to observed outcomes and return them with the hand-tuned ones."""
    return weights.learn_weights(
        build_backtest_population(load_events(spark, data_dir), cutoff)
    )


def score_calibration(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Calibrate scores to monotonically non-increasing liquidation probabilities."""
    return weights.calibrate_scores(
        build_backtest_population(load_events(spark, data_dir), cutoff)
    )


def liquidation_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train and save a model, then predict each borrower's post-cutoff liquidation probability.

    The result includes the observed outcome.
    """
    events = load_events(spark, data_dir)
    model_dir = f"{output_dir or new_scratch_path(spark, 'liquidations')}/model"
    liquidations.train_liquidation_model(events, cutoff, model_dir)
    predictions = liquidations.predict_liquidations(events, cutoff, model_dir)
    return with_outcome(predictions, events.filter(col("event_time") >= cutoff))


def bot_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier on labelled wallets, then predict per-wallet bot probability."""
    labels = read_table(spark, data_dir, "wallet_labels")
    wallets = bots.with_labels(
        bots.build_behaviour_features(load_events(spark, data_dir)), labels
    )
    model_dir = f"{output_dir or new_scratch_path(spark, 'bots')}/model"
    bots.train_bot_classifier(wallets, model_dir)
    return bots.predict_bots(wallets, model_dir).select(
        "wallet", "split", "is_bot", "probability"
    )
