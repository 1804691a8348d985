"""Build a large feed ledger in batches of wallets, so that an interrupted run can be resumed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, lower, pmod, xxhash64

from ledger_risk.feeds.ledger import build_ledger
from ledger_risk.feeds.records import get_valid_records
from ledger_risk.feeds.responses import parse_responses
from ledger_risk.rules import DEFAULT_RULES, FeedRules
from ledger_risk.sources.batch_tables import BATCH, BatchTable
from ledger_risk.sources.filesystem import create_marker, list_names, set_aside
from ledger_risk.sources.tables import LEDGER_RECORD_SCHEMA, SCHEMAS


class FeedIngest:
    """A resumable ingestion job that stores its partitioned `input` and `ledger` in one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: FeedRules = DEFAULT_RULES
    ):
        self._spark = spark
        self._input = f"{folder}/input"
        self._rules = rules
        self.ledger = BatchTable(spark, f"{folder}/ledger", LEDGER_RECORD_SCHEMA)

    def run(
        self,
        wallet_list: DataFrame,
        responses: DataFrame,
        num_batches: int,
        should_stop: Callable[[int], bool] = lambda batch_id: False,
    ) -> bool:
        """Ingest all uncommitted batches and return whether the ledger is complete.

        The first run snapshots the input and the batch count, so a restart cannot skip or
        duplicate a wallet. `should_stop` is called before each batch is committed.
        """
        committed_ids = self.ledger.batches()
        for batch_id in range(self._divide_input(wallet_list, responses, num_batches)):
            if batch_id in committed_ids:
                continue
            parsed_responses = parse_responses(
                self._read_input("explorer_responses", batch_id)
            )
            valid_records = get_valid_records(parsed_responses, self._rules)
            wallet_entries = self._read_input("wallet_list", batch_id)
            self.ledger.stage(
                batch_id, build_ledger(valid_records, wallet_entries, self._rules)
            )
            if should_stop(batch_id):
                return False
            self.ledger.commit(batch_id)
        return True

    def coverage(self) -> DataFrame:
        """Return the row count, transaction count and block range for each ingested wallet."""
        per_wallet = self.ledger.read().groupBy(col("user_wallet").alias("wallet"))
        return per_wallet.agg(
            count("*").alias("ledger_rows"),
            count_distinct("tx_hash").alias("transactions"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )

    def _divide_input(
        self, wallet_list: DataFrame, responses: DataFrame, num_batches: int
    ) -> int:
        """Hash-partition the input once, so that each batch reads only its own partition."""
        if count_markers := list_names(self._spark, f"{self._input}/_batch_count"):
            return int(count_markers[0])
        inputs = [
            ("wallet_list", wallet_list, "wallet_id"),
            ("explorer_responses", responses, "address"),
        ]
        for table, df, address_col in inputs:
            with_batch_id = df.withColumn(
                BATCH, pmod(xxhash64(lower(address_col)), lit(num_batches))
            )
            set_aside(self._spark, f"{self._input}/{table}")
            with_batch_id.write.partitionBy(BATCH).parquet(f"{self._input}/{table}")
        create_marker(self._spark, f"{self._input}/_batch_count/{num_batches}")
        return num_batches

    def _read_input(self, table: str, batch_id: int) -> DataFrame:
        reader = self._spark.read.schema(f"{SCHEMAS[table]}, {BATCH} int")
        return (
            reader.parquet(f"{self._input}/{table}")
            .filter(col(BATCH) == batch_id)
            .drop(BATCH)
        )
