"""Upsert new and corrected records from exported JSON files into a ledger table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledger_risk.operators.latest import latest_per_key
from ledger_risk.sources.batch_tables import BatchTable, MergeTable, last_write_wins
from ledger_risk.sources.ledger_json import split_ledger_files
from ledger_risk.sources.tables import LEDGER_RECORD_SCHEMA, SCHEMAS

_LINEAGE_COLUMNS = {"landed_at": "timestamp", "export_id": "bigint", "pos": "int"}
_EXPORT_RECORD_SCHEMA = ", ".join(
    [LEDGER_RECORD_SCHEMA, *map(" ".join, _LINEAGE_COLUMNS.items())]
)


class LedgerStore:
    """A `ledger` table keyed by record ID, with quarantine tables for invalid files and records."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{_EXPORT_RECORD_SCHEMA}, preloaded boolean"
        # Conflicts are resolved by lineage columns alone, so merges are order-independent and idempotent.
        merge_latest = last_write_wins(
            "record_id", order=list(_LINEAGE_COLUMNS), preloaded=F.max
        )
        self._table = MergeTable(spark, f"{folder}/ledger", schema, merge_latest)
        self.unsound_files = BatchTable(
            spark, f"{folder}/unsound_files", SCHEMAS["ledger_exports"]
        )
        self.records_without_id = BatchTable(
            spark, f"{folder}/without_id", _EXPORT_RECORD_SCHEMA
        )

    def preload(self, ledger: DataFrame) -> None:
        """Seed the table once with existing records. Any exported version takes precedence."""
        null_lineage = {
            name: lit(None).cast(data_type)
            for name, data_type in _LINEAGE_COLUMNS.items()
        }
        records = ledger.distinct().withColumns(
            {**null_lineage, "preloaded": lit(True)}
        )
        self._table.upsert(0, records)

    def apply(self, run_id: int, exports: DataFrame) -> None:
        """Upsert the records in `exports`, replacing entire rows. `run_id` starts at 1.

        For each record ID, the last record in the latest file takes precedence. Readers see the
        previous version of the table until the run commits.
        """
        if run_id < 1:
            raise ValueError("runs are counted from 1")
        records, malformed_files = split_ledger_files(exports)
        self.unsound_files.write(run_id, malformed_files)
        self.records_without_id.write(run_id, records.filter("record_id IS NULL"))
        changes = records.filter("record_id IS NOT NULL").withColumn(
            "preloaded", lit(False)
        )
        self._table.upsert(
            run_id, latest_per_key(changes, ["record_id"], list(_LINEAGE_COLUMNS))
        )

    def read(self) -> DataFrame:
        """Return the current records with their `outcome`: 'kept', 'replaced' or 'inserted'."""
        outcome = (
            when(col("export_id").isNull(), "kept")
            .when(col("preloaded"), "replaced")
            .otherwise("inserted")
        )
        return self._table.read().withColumn("outcome", outcome).drop("preloaded")
