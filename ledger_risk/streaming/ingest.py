"""Streaming jobs that ingest ledger JSON files and explorer responses, and deduplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from ledger_risk.feeds.ledger import get_listed_transactions
from ledger_risk.feeds.records import (
    TRANSACTION_KEY,
    get_valid_records,
    malformed_records,
)
from ledger_risk.feeds.responses import RECORD_KEYS, failed_responses, parse_responses
from ledger_risk.rules import DEFAULT_RULES, FeedRules
from ledger_risk.sources.batch_tables import BatchTable, MergeTable, last_write_wins
from ledger_risk.sources.ledger_folder import (
    RANGE_BYTES,
    read_file_contents,
    get_new_files,
    parse_ledger_files,
    estimate_read_tasks,
)
from ledger_risk.sources.scratch import Workspace, checkpoint
from ledger_risk.sources.tables import LEDGER_RECORD_SCHEMA, SCHEMAS
from ledger_risk.streaming.job import StreamingJob, cached
from ledger_risk.streaming.state import (
    LARGE_STATE_CONF,
    STATE_PARTITIONS_SETTING,
    deduplicate_stream,
)

_EVENT_KEY = ("user_wallet", "log_id")
_NULL_KEY_CONDITION = "user_wallet IS NULL OR log_id IS NULL"

_FILE_SCHEMA = "file_path string, size bigint, is_sound boolean"
_QUARANTINE_SCHEMA = "file_path string, start bigint, content binary"
_TRANSACTION_SCHEMA = """
    wallet string, tx_hash string, epoch_seconds bigint, block_number bigint, action string,
    amount double, asset_symbol string, pool_id string,
    precedence struct<is_call: boolean, fetched_at: timestamp, response_id: bigint, pos: int>
"""
_RESPONSE_METADATA_SCHEMA = "response_id bigint, wallet string, fetched_at timestamp"
_FAILURE_SCHEMA = (
    f"{_RESPONSE_METADATA_SCHEMA}, feed string, outcome string, message string"
)
_RAW_RECORD_SCHEMA = ", ".join(
    [
        _RESPONSE_METADATA_SCHEMA,
        "pos int",
        *(f"{name} string" for name in ("kind", *RECORD_KEYS)),
    ]
)


class LedgerFileLoader(StreamingJob):
    """Append the records of a `stream_ledger_files` stream to a `ledger` table.

    The `quarantine` table holds the raw bytes of each malformed file, in ranges at offset `start`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
    ):
        super().__init__(folder)
        self._range_bytes = range_bytes
        record_schema = f"file_path string, pos bigint, {LEDGER_RECORD_SCHEMA}"
        self.ledger = BatchTable(spark, f"{folder}/ledger", record_schema)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)
        self.files = BatchTable(spark, f"{folder}/files", _FILE_SCHEMA)
        self._landed = BatchTable(
            spark, f"{folder}/landed", "file_path string, size bigint"
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Load valid files and quarantine malformed ones."""
        # The folder may change, so persist the file list for a replayed batch to reuse.
        if batch_id not in self._landed.batches():
            new_files = checkpoint(get_new_files(rows, self._landed.read()))
            if new_files.isEmpty():
                return
            self._landed.write(batch_id, new_files.hint("rebalance"))
        files = self._landed.read_batches([batch_id])
        tasks = estimate_read_tasks(files)
        with Workspace(rows.sparkSession) as workspace:
            parsed = parse_ledger_files(
                files, range_bytes=self._range_bytes, store=workspace.store, tasks=tasks
            )
            self.ledger.write(batch_id, parsed.records)
            self.quarantine.write(
                batch_id, read_file_contents(parsed.files.filter("NOT is_sound"), tasks)
            )
            self.files.write(batch_id, parsed.files)

    def read(self) -> DataFrame:
        """Return each file's `outcome` ('loaded' or 'rejected') and `records` and `wallets` counts."""
        outcome_expr = "if(is_sound, 'loaded', 'rejected') AS outcome"
        per_file = self.ledger.read().groupBy("file_path")
        counts = per_file.agg(
            count("*").alias("records"), count_distinct("user_wallet").alias("wallets")
        )
        files = self.files.read().selectExpr("file_path", outcome_expr)
        return files.join(counts, "file_path", "left").fillna(0)


class FeedLedgerStream(StreamingJob):
    """Maintain one classified row per listed wallet and transaction from `explorer_responses`.

    Conflicts are resolved by precedence, not arrival order, so a late token transfer does not
    overwrite the contract call of the same transaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wallet_list: DataFrame,
        rules: FeedRules = DEFAULT_RULES,
    ):
        super().__init__(folder)
        self._wallet_list = wallet_list
        self._rules = rules
        merge_fn = last_write_wins(*TRANSACTION_KEY, order=["precedence"])
        self._ledger = MergeTable(
            spark, f"{folder}/ledger", _TRANSACTION_SCHEMA, merge_fn
        )
        self.failed = BatchTable(spark, f"{folder}/failed_responses", _FAILURE_SCHEMA)
        self.malformed = BatchTable(
            spark, f"{folder}/malformed_records", _RAW_RECORD_SCHEMA
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the batch's transactions and quarantine failed responses and malformed records."""
        with cached(parse_responses(rows)) as parsed:
            self.failed.write(batch_id, failed_responses(parsed))
            self.malformed.write(batch_id, malformed_records(parsed, self._rules))
            valid_records = get_valid_records(parsed, self._rules)
            self._ledger.upsert(
                batch_id,
                get_listed_transactions(valid_records, self._wallet_list, self._rules),
            )

    def read(self) -> DataFrame:
        """Return the `transaction_columns` and source `response_id` for each wallet and hash."""
        return (
            self._ledger.read().select("*", "precedence.response_id").drop("precedence")
        )


class LedgerDeduplicator(StreamingJob):
    """Deduplicate a `ledger_events` stream, no matter how late the duplicates arrive.

    Events are keyed by wallet and log ID. The state store holds every key seen, so the cost of a
    batch does not depend on the number of earlier batches. `state_partitions` defaults to one per
    core and cannot be changed after the first run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        num_partitions = state_partitions or spark.sparkContext.defaultParallelism
        super().__init__(
            folder, {**LARGE_STATE_CONF, STATE_PARTITIONS_SETTING: str(num_partitions)}
        )
        self._events = BatchTable(spark, f"{folder}/events", SCHEMAS["ledger_events"])
        self.set_aside = BatchTable(
            spark, f"{folder}/set_aside", SCHEMAS["ledger_events"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Deduplicate events, passing through all rows with a null wallet or log ID."""
        deduplicated = deduplicate_stream(stream.dropna(subset=_EVENT_KEY), _EVENT_KEY)
        return deduplicated.unionByName(stream.filter(_NULL_KEY_CONDITION))

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Append the events and quarantine rows with a null key in `set_aside`."""
        batch_df = checkpoint(rows)
        self.set_aside.write(batch_id, batch_df.filter(_NULL_KEY_CONDITION))
        self._events.write(batch_id, batch_df.dropna(subset=_EVENT_KEY))

    def read(self) -> DataFrame:
        """Return one full ledger row per event."""
        return self._events.read()
