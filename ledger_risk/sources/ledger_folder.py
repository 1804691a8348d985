"""Read a folder of ledger JSON files, splitting files that are too large for a single task.

Every file is processed the same way, regardless of its size or name.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, lit, when

from ledger_risk.session import get_shuffle_partitions
from ledger_risk.sources.arrow_files import (
    split_into_byte_ranges,
    list_files_at_path,
    list_files,
    read_ranges,
)
from ledger_risk.sources.filesystem import qualify_path
from ledger_risk.sources.json_arrays import split_json_arrays
from ledger_risk.sources.ledger_json import LEDGER_COLUMNS, unnest_ledger_files
from ledger_risk.sources.scratch import checkpoint, scratch_table
from ledger_risk.sources.tables import read_file_stream

RANGE_BYTES = 4 << 20

# No valid record is this long. This many bytes without a split point means a missing quote or bracket.
_MAX_RECORD_BYTES = 64 << 20

# Spark's file stream source skips empty and hidden files.
_SKIPPED_BY_SPARK_FILTER = r"size = 0 OR file_path RLIKE '/[_.]'"


def list_ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_path` and `size` of a single file, or of all files in a folder recursively."""
    return checkpoint(list_files_at_path(spark, folder))


def stream_ledger_files(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the files that arrive in a folder, as input for `get_new_files`.

    Each micro-batch also has a row with the `folder` itself, used to list the files Spark skips.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = read_file_stream(
        spark,
        folder,
        files_per_batch,
        format="binaryFile",
        schema=schema,
        recursiveFileLookup=True,
    )
    # Only metadata is read, so coalesce: Spark would plan as many tasks as for a full scan.
    cores = spark.sparkContext.defaultParallelism
    file_metadata = files.selectExpr("path AS file_path", "length AS size").coalesce(
        cores
    )
    heartbeats = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    folder_rows = heartbeats.select(lit(qualify_path(spark, folder)).alias("folder"))
    return file_metadata.unionByName(folder_rows, allowMissingColumns=True)


def get_new_files(batch_df: DataFrame, seen_files: DataFrame) -> DataFrame:
    """Return the new files in a `stream_ledger_files` batch, given earlier batches' `seen_files`."""
    streamed_files = batch_df.filter("folder IS NULL").drop("folder")
    skipped_files = list_files(batch_df.select("folder").dropna()).filter(
        _SKIPPED_BY_SPARK_FILTER
    )
    new_skipped = skipped_files.join(
        seen_files.filter(_SKIPPED_BY_SPARK_FILTER), "file_path", "left_anti"
    )
    return streamed_files.filter(f"NOT ({_SKIPPED_BY_SPARK_FILTER})").unionByName(
        new_skipped
    )


@dataclass(frozen=True)
class ParsedFiles:
    """The result of parsing a set of ledger files.

    Attributes:
        files: Each `file_path` with its `size` and its validity flag, `is_sound`.
        records: The records of the valid files, with their `file_path` and `pos`.
    """

    files: DataFrame
    records: DataFrame


def estimate_read_tasks(files: DataFrame) -> int:
    """Return the larger of the core and byte range counts, capped at the shuffle partition count."""
    spark = files.sparkSession
    num_ranges = (files.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES + 1
    return min(
        max(num_ranges, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def _parse_file_splits(
    files: DataFrame, range_bytes: int, tasks: int | None
) -> DataFrame:
    splits = split_json_arrays(files, range_bytes, tasks).withColumn(
        "is_last", expr("end = size")
    )
    is_oversized = col("end") - col("start") > 2 * range_bytes + _MAX_RECORD_BYTES
    bounded = splits.withColumn(
        "end", when(is_oversized, col("start")).otherwise(col("end"))
    )
    json_arrays = read_ranges(bounded, tasks).selectExpr(
        "file_path",
        "size",
        "start",
        "start = 0 AND is_last AS is_whole",
        "concat(if(start = 0, '', '['), string(content), if(is_last, '', ']')) AS file_text",
    )
    return unnest_ledger_files(json_arrays)


def parse_ledger_files(
    files: DataFrame,
    columns: Sequence[Column | str] = LEDGER_COLUMNS,
    range_bytes: int = RANGE_BYTES,
    store: Callable[[DataFrame], DataFrame] = scratch_table,
    tasks: int | None = None,
) -> ParsedFiles:
    """Parse the listed files once, in splits of about `range_bytes`, and select `columns`.

    A file is valid if it is one complete JSON array of objects. The result is backed by tables
    materialized with `store`. `tasks` defaults to the number of shuffle partitions.
    """
    split_cols = ["file_path", "size", "start", "is_whole", "is_sound"]
    parsed = store(
        _parse_file_splits(files, range_bytes, tasks).select(
            *split_cols, "pos", *columns
        )
    )
    file_window = Window.partitionBy("file_path")
    record_count = count("pos")
    is_valid_split = col("is_sound") & (col("is_whole") | (record_count > 0))
    split_stats = parsed.groupBy(*split_cols).agg(
        bool_and(is_valid_split).over(file_window).alias("all_fit"),
        (F.sum(record_count).over(file_window.orderBy("start")) - record_count).alias(
            "earlier"
        ),
    )
    splits = store(split_stats)
    records = parsed.filter("pos IS NOT NULL")
    offsets = splits.filter("all_fit AND NOT is_whole").select(
        "file_path", "start", "earlier"
    )
    split_records = records.filter("NOT is_whole").join(offsets, ["file_path", "start"])
    with_offsets = (
        records.filter("is_whole")
        .withColumn("earlier", lit(0))
        .unionByName(split_records)
    )
    return ParsedFiles(
        splits.filter("start = 0").selectExpr(
            "file_path", "size", "all_fit AS is_sound"
        ),
        with_offsets.withColumn("pos", expr("earlier + pos")).drop(
            "earlier", *split_cols[1:]
        ),
    )


def read_file_contents(files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the raw bytes of the listed files as rows of `file_path`, `start` and `content`."""
    ranges = split_into_byte_ranges(files.select("file_path", "size"), RANGE_BYTES)
    return read_ranges(ranges, tasks).select("file_path", "start", "content")
