"""Read and write the ledger as JSON array files or JSON Lines."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, posexplode_outer, struct, to_json, when

from ledger_risk.functions.text import is_array_of_objects, parse_strict_json
from ledger_risk.sources.filesystem import Draft, list_names, move, set_aside
from ledger_risk.sources.scratch import scratch_table

# Mappings from ledger column names to JSON keys.
_TOP_LEVEL_KEYS = {
    "user_wallet": "userWallet",
    "network": "network",
    "protocol": "protocol",
    "tx_hash": "txHash",
    "log_id": "logId",
    "epoch_seconds": "timestamp",
    "block_number": "blockNumber",
    "action": "action",
}
_ACTION_DATA_KEYS = {
    "action_type": "type",
    "amount": "amount",
    "asset_symbol": "assetSymbol",
    "asset_price_usd": "assetPriceUSD",
    "pool_id": "poolId",
    "user_id": "userId",
}

LEDGER_COLUMNS = ("record_id", *_TOP_LEVEL_KEYS, "action_data")

_RECORD_SCHEMA = f"""
    _id struct<`$oid`: string>, userWallet string, network string, protocol string, txHash string,
    logId string, timestamp bigint, blockNumber bigint, action string,
    actionData struct<{", ".join(f"{key} string" for key in _ACTION_DATA_KEYS.values())}>
"""


def _ledger_column_exprs() -> list[str]:
    fields = ", ".join(
        f"actionData.{key} AS {name}" for name, key in _ACTION_DATA_KEYS.items()
    )
    return [
        "_id.`$oid` AS record_id",
        *(f"{key} AS {name}" for name, key in _TOP_LEVEL_KEYS.items()),
        f"struct({fields}) AS action_data",
    ]


def unnest_ledger_files(files: DataFrame) -> DataFrame:
    """Parse each `file_text` into ledger records indexed by `pos`, preserving other columns.

    A file is valid (`is_sound`) if it is one complete JSON array of objects. Values of the wrong
    JSON type become null, and duplicate keys resolve to the last value. A malformed or empty file
    yields a single row with a null `pos`. Only malformed files keep their `file_text`.
    """
    text = col("file_text")
    is_valid = col("is_sound")
    parsed = parse_strict_json(
        text, f"array<struct<{_RECORD_SCHEMA}>>", "array<struct<action: string>>"
    )
    validated = (
        files.withColumn("records", parsed)
        .withColumn("is_sound", is_array_of_objects(col("records")))
        .withColumn("file_text", when(~is_valid, text))
    )
    records = posexplode_outer(when(is_valid, col("records"))).alias("pos", "record")
    return (
        validated.select(*files.columns, is_valid, records)
        .select("*", "record.*")
        .selectExpr(*files.columns, "is_sound", "pos", *_ledger_column_exprs())
    )


def split_ledger_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse once and return the records of valid files, and the malformed files unchanged."""
    parsed = scratch_table(unnest_ledger_files(files))
    records = parsed.filter("pos IS NOT NULL").drop("is_sound", "file_text")
    return records, parsed.filter("NOT is_sound").select(*files.columns)


def read_ledger_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the records of a JSON Lines ledger, and each malformed `line` with its `file_path`."""
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path", "'[' || value || ']'"
    )
    records, malformed = split_ledger_files(lines.toDF("file_path", "file_text"))
    line_expr = "substring(file_text, 2, length(file_text) - 2) AS line"
    return records.select(*LEDGER_COLUMNS), malformed.selectExpr("file_path", line_expr)


def _overwrite_ledger(
    ledger: DataFrame, path: str, write_fn: Callable[[DataFrame, str], None]
) -> bool:
    """Rename columns to their JSON keys and overwrite `path` using `write_fn`.

    If the ledger is empty, clear `path` and return False.
    """
    action_data = [
        col(f"action_data.{name}").alias(key) for name, key in _ACTION_DATA_KEYS.items()
    ]
    records = ledger.select(
        struct(col("record_id").alias("$oid")).alias("_id"),
        *(col(name).alias(key) for name, key in _TOP_LEVEL_KEYS.items()),
        struct(*action_data).alias("actionData"),
    )
    observation = Observation()
    with Draft(ledger.sparkSession, path) as staging:
        write_fn(
            records.observe(observation, count("*").alias("records")), staging.path
        )
        if not observation.get.get("records"):
            set_aside(ledger.sparkSession, path)
            return False
        staging.publish()
        return True


def write_ledger_lines(ledger: DataFrame, path: str) -> DataFrame:
    """Write a ledger as JSON Lines, preserving null fields, and return it read back from `path`.

    An empty ledger writes nothing and clears any previous output at `path`.
    """
    if not _overwrite_ledger(
        ledger, path, lambda df, dest: df.write.json(dest, ignoreNullFields=False)
    ):
        return ledger.limit(0)
    written = ledger.sparkSession.read.schema(_RECORD_SCHEMA).json(
        path, mode="FAILFAST"
    )
    return written.selectExpr(*_ledger_column_exprs())


def write_ledger_arrays(ledger: DataFrame, path: str, one_file: bool = False) -> None:
    """Write a ledger as files of one JSON array each, preserving null fields.

    An empty ledger leaves nothing at `path`. With `one_file`, a single task writes all the output.
    """

    def wrap_in_json_array(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"line": ["["]})
        for index, batch in enumerate(filter(len, batches)):
            separators = pa.array(["," if index else " ", *"," * (len(batch) - 1)])
            yield pa.record_batch(
                {"line": pc.binary_join_element_wise(separators, batch[0], "")}
            )
        yield pa.record_batch({"line": ["]"]})

    def write_arrays(records: DataFrame, folder: str) -> None:
        lines = records.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        ).toDF("line")
        partitioned = lines.repartition(1) if one_file else lines
        partitioned.mapInArrow(wrap_in_json_array, "line string").write.text(folder)
        for name in list_names(ledger.sparkSession, folder):
            if name.endswith(".txt"):
                move(
                    ledger.sparkSession, f"{folder}/{name}", f"{folder}/{name[:-3]}json"
                )

    _overwrite_ledger(ledger, path, write_arrays)
