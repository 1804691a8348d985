"""The published score table and its change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ledger_risk.sources.batch_tables import BatchTable

_SCORE_SCHEMA = "wallet string, credit_score int, previous_score int, outcome string"


class ScoreTable:
    """A snapshot of the latest run's `scores`, with a log of `changes` across all runs.

    Scores from different runs are on different scales, so each run atomically replaces the
    snapshot. Wallets that the run did not score are removed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.scores = BatchTable(spark, f"{folder}/scores", _SCORE_SCHEMA)
        self.changes = BatchTable(
            spark, f"{folder}/changes", f"run bigint, {_SCORE_SCHEMA}"
        )

    def publish(self, run_id: int, scores: DataFrame) -> None:
        """Replace the snapshot with a run's scores and log the changes. Retries are idempotent."""
        if run_id in self.changes.batches():
            return
        previous_scores = self.scores.read().selectExpr(
            "wallet", "credit_score AS previous_score"
        )
        outcome = (
            when(col("previous_score").isNull(), "inserted")
            .when(col("previous_score") != col("credit_score"), "updated")
            .otherwise("unchanged")
        )
        snapshot = scores.join(previous_scores, "wallet", "left").withColumn(
            "outcome", outcome
        )
        self.scores.write(run_id, snapshot, replaces=True)
        # Derive the log from the committed snapshot so they stay consistent after a failure between writes.
        changed_scores = self.scores.read_batches([run_id]).filter(
            "outcome != 'unchanged'"
        )
        self.changes.write(
            run_id, changed_scores.withColumn("run", lit(run_id).cast("long"))
        )
