"""Queries on the explorer feeds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, zeroifnull

from ledger_risk.feeds import audits, ledger, records, responses, signals
from ledger_risk.jobs.score_feeds import export_feed_ledger, write_feed_ledger
from ledger_risk.plans.inputs import (
    load_feeds,
    load_valid_feed_records,
    load_explorer_responses,
)
from ledger_risk.sources.filesystem import replacing
from ledger_risk.sources.ledger_folder import stream_ledger_files
from ledger_risk.sources.scratch import checkpoint, new_scratch_path, write_table
from ledger_risk.sources.tables import read_table
from ledger_risk.streaming.ingest import LedgerFileLoader

logger = logging.getLogger(__name__)


def _load_transactions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    enriched = load_valid_feed_records(spark, data_dir).select(
        "*", *ledger.transaction_columns()
    )
    return records.dedupe_transactions(enriched, *columns).drop("precedence")


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw response as successful, empty or failed."""
    record_count = zeroifnull(array_size("result")).alias("records")
    parsed = load_explorer_responses(spark, data_dir)
    return parsed.select(
        "response_id", "wallet", "feed", "outcome", "message", record_count
    )


def feed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten both feeds into one table of raw transactions and write it for reuse."""
    flattened = records.explode_feed_records(load_explorer_responses(spark, data_dir))
    return write_table(
        flattened, f"{output_dir or new_scratch_path(spark, 'feeds')}/records"
    )


def feed_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation result of each feed record, and quarantine malformed records."""
    validated = checkpoint(
        records.validate_records(
            records.explode_feed_records(load_explorer_responses(spark, data_dir))
        )
    )
    malformed = validated.filter(col("verdict") == records.MALFORMED)
    write_table(
        malformed, f"{output_dir or new_scratch_path(spark, 'feeds')}/malformed_records"
    )
    return validated.select("response_id", "pos", "wallet", "kind", "verdict")


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last record per wallet and transaction hash, across both feeds and all fetches."""
    source_columns = ["kind", "response_id", "pos"]
    return _load_transactions(
        spark, data_dir, *source_columns, "epoch_seconds", "block_number"
    )


def classify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transaction by lending action."""
    return _load_transactions(spark, data_dir, "kind", "action").drop("copies")


def token_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount, asset and pool of each transaction."""
    return _load_transactions(
        spark, data_dir, "amount", "asset_symbol", "pool_id"
    ).drop("copies")


def feeds_to_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger of the listed wallets as nested JSON and return it flattened."""
    written = write_feed_ledger(
        read_table(spark, data_dir, "wallet_list"),
        read_table(spark, data_dir, "explorer_responses"),
        output_dir or new_scratch_path(spark, "feeds"),
    )
    flattened = written.select("*", "action_data.*").drop("action_data")
    return flattened.withColumn("amount", col("amount").cast("double"))


def feed_ledger_handover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_file: bool = False,
) -> DataFrame:
    """Export the feed ledger as JSON array files and re-ingest them through the file stream."""
    output_dir = output_dir or new_scratch_path(spark, "handover")
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("wallet_list", "explorer_responses")
    )
    files = export_feed_ledger(*inputs, output_dir, one_file=one_file)
    with replacing(spark, f"{output_dir}/loaded") as load_dir:
        stream = stream_ledger_files(spark, files, files_per_batch=1_000)
        LedgerFileLoader(spark, load_dir).start(stream).awaitTermination()
    loaded = LedgerFileLoader(spark, f"{output_dir}/loaded").ledger.read()
    detail_columns = [
        "epoch_seconds",
        "block_number",
        "action",
        "action_data.asset_symbol",
    ]
    amount = col("action_data.amount").cast("double").alias("amount")
    transactions = loaded.groupBy("user_wallet", "tx_hash", *detail_columns, amount)
    return transactions.agg(count("*").alias("copies"))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion counts for each listed address, and log the run totals."""
    counts = checkpoint(ledger.compute_ingest_counts(*load_feeds(spark, data_dir)))
    logger.info("Feed run totals: %s", ledger.compute_ingest_totals(counts))
    return counts


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wallet feeds to refetch because they are missing or their last request failed."""
    outcomes = responses.get_response_outcomes(
        read_table(spark, data_dir, "explorer_responses")
    )
    return responses.get_feeds_to_refetch(
        outcomes, read_table(spark, data_dir, "wallet_list")
    )


def function_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report called functions that the keyword rules miss, or label differently once corrected."""
    return audits.function_rule_audit(load_valid_feed_records(spark, data_dir))


def dedupe_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report token transfers that deduplication replaces with a call, and the data lost."""
    return audits.dedupe_loss_audit(load_valid_feed_records(spark, data_dir))


def collateral_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's deposits, withdrawals and transfers of deposit tokens."""
    return signals.collateral_flows(load_valid_feed_records(spark, data_dir))


def failed_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each wallet's failed repayment calls, and those never successfully retried."""
    return signals.count_failed_repayments(load_valid_feed_records(spark, data_dir))


def decoded_call_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the actual asset and amount of lending calls from their call data."""
    markets = read_table(spark, data_dir, "lending_markets")
    return signals.decode_call_amounts(
        load_valid_feed_records(spark, data_dir), markets
    )
