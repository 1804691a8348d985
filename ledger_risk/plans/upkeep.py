"""Queries that exercise a stored table's lifecycle: build, update, stop, restart and retry."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledger_risk.functions.numbers import ledger_amount
from ledger_risk.jobs.export_merge import LedgerStore
from ledger_risk.jobs.feature_store import FeatureStore
from ledger_risk.jobs.feed_ingest import FeedIngest
from ledger_risk.jobs.score_table import ScoreTable
from ledger_risk.plans.inputs import DEFAULT_CUTOFF, load_population
from ledger_risk.sources.scratch import new_scratch_path
from ledger_risk.sources.tables import read_table

BATCH_BOUNDARIES = (datetime(2024, 7, 1, tzinfo=UTC), DEFAULT_CUTOFF)


def feed_ingest_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Interrupt, resume and rerun a feed ingest, then return its per-wallet coverage."""
    path = output_dir or new_scratch_path(spark, "ingest")
    wallet_list = read_table(spark, data_dir, "wallet_list")
    responses = read_table(spark, data_dir, "explorer_responses")
    FeedIngest(spark, path).run(
        wallet_list, responses, batches, lambda batch: batch == 1
    )
    FeedIngest(spark, path).run(wallet_list, responses, batches)
    completed_ingest = FeedIngest(spark, path)
    completed_ingest.run(wallet_list, responses, batches)
    return completed_ingest.coverage()


def ledger_export_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected records from JSON exports and return the stored ledger."""
    store = LedgerStore(spark, output_dir or new_scratch_path(spark, "ledger"))
    store.preload(read_table(spark, data_dir, "ledger_events"))
    store.apply(1, read_table(spark, data_dir, "ledger_exports"))
    amount = ledger_amount(col("action_data.amount")).alias("amount")
    return store.read().select(
        "record_id",
        "user_wallet",
        "epoch_seconds",
        "action",
        amount,
        "outcome",
        "export_id",
    )


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    breaks: Sequence[datetime] = BATCH_BOUNDARIES,
) -> DataFrame:
    """Load the ledger incrementally in batches split at `breaks` and return the feature table.

    The store is reopened for each batch, and the first batch is replayed to exercise idempotency.
    """
    path = output_dir or new_scratch_path(spark, "features")
    remaining = read_table(spark, data_dir, "ledger_events")
    batches = []
    for boundary in breaks:
        batches.append(remaining.filter(col("ingested_at") < boundary))
        remaining = remaining.filter(col("ingested_at") >= boundary)
    batches.append(remaining)
    for batch_id in [*range(len(batches)), 0]:
        FeatureStore(spark, path).apply(batch_id, batches[batch_id])
    return FeatureStore(spark, path).read()


def score_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the score table after a run at the cutoff, a full run and a retry of the full run."""
    table = ScoreTable(spark, output_dir or new_scratch_path(spark, "scores"))
    table.publish(1, load_population(spark, data_dir, ingested_before=cutoff).scores)
    current_scores = load_population(spark, data_dir).scores
    table.publish(2, current_scores)
    table.publish(2, current_scores)
    return table.scores.read()
