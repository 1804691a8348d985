"""Streaming jobs that update features and scores as `ledger_events` arrive."""

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.jobs.feature_store import FeatureStore
from ledger_risk.rules import FEATURES
from ledger_risk.scoring.reports import band
from ledger_risk.scoring.scale import Population
from ledger_risk.sources.batch_tables import BatchTable
from ledger_risk.streaming.job import StreamingJob


class FeatureStream(StreamingJob):
    """Update wallet features incrementally by applying each micro-batch to the feature store."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._features = FeatureStore(spark, folder)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert features for the wallets that have events in the batch."""
        self._features.apply(batch_id, rows)

    def read(self) -> DataFrame:
        """Return each `wallet` and its 13 features."""
        return self._features.read().select("wallet", *FEATURES)


class ScoreStream(StreamingJob):
    """Publish scores for all wallets after each batch, since one event can change every score."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._features = FeatureStore(spark, folder)
        self._scores = BatchTable(
            spark, f"{folder}/scores", "wallet string, credit_score int"
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Update the features, rescore all wallets and atomically replace the scores."""
        self._features.apply(batch_id, rows)
        self._scores.write(
            batch_id, Population.of(self._features.read()).scores, replaces=True
        )

    def read(self) -> DataFrame:
        """Return the latest published `wallet`, `credit_score` and `band`."""
        return self._scores.read().select("*", band())
