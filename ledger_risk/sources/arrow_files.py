"""Executor-side file access with PyArrow, for cases that Spark's readers do not support.

Spark's readers cannot fetch byte ranges, and silently skip files that are empty or whose names
start with `_` or `.`. PyArrow supports shared mounts, `hdfs://`, `s3://` and `gs://`.
"""

import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence
from pyspark.sql.types import BinaryType, StructField, StructType

from ledger_risk.session import get_shuffle_partitions
from ledger_risk.sources.filesystem import qualify_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Non-data paths created by writers: success markers, checksums, staging and replaced output.
_INTERNAL_PATH_PATTERN = re.compile(
    r"/(_SUCCESS|\.[^/]*\.crc)\Z|/(_temporary|_replaced|_draft-\w+)/"
)

_BATCH_BYTES = 4 << 20


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    scheme, rest = re.fullmatch(
        r"(?:([a-z][a-z0-9]*):(?=/))?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), re.sub("^/+", "/", rest)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = resolve_path(path)
    return fs.open_input_file(fs_path)


def _list_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_path in (path for batch in batches for path in batch[0].to_pylist()):
        fs, root = resolve_path(input_path)
        entries = [fs.get_file_info(root)]
        if not entries[0].is_file:
            entries = fs.get_file_info(FileSelector(root, recursive=True))
        file_sizes = {
            input_path + entry.path.removeprefix(root): entry.size
            for entry in entries
            if entry.is_file
            and not _INTERNAL_PATH_PATTERN.search(entry.path.removeprefix(root))
        }
        if file_sizes:
            yield pa.record_batch(
                {"file_path": list(file_sizes), "size": list(file_sizes.values())}
            )


def list_files(paths_df: DataFrame) -> DataFrame:
    """Recursively list each file's `file_path` and `size`, given a single column of qualified paths."""
    return paths_df.toDF("folder").mapInArrow(
        _list_file_batches, "file_path string, size long"
    )


def list_files_at_path(spark: SparkSession, path: str) -> DataFrame:
    """Run `list_files` on a single directory or file."""
    return list_files(
        spark.range(1, numPartitions=1).select(lit(qualify_path(spark, path)))
    )


def split_into_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split each file into byte ranges from `start` to `end`; an empty file yields one empty range."""
    start_offsets = sequence(
        lit(0), greatest(col("size") - 1, lit(0)), lit(range_bytes)
    )
    ranges = files.withColumn("start", explode(start_offsets))
    return ranges.withColumn("end", least(col("start") + range_bytes, "size"))


def repartition_ranges(
    ranges: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition byte ranges across tasks, since Spark would not parallelize such small rows."""
    return ranges.repartition(
        num_partitions or get_shuffle_partitions(ranges.sparkSession),
        "file_path",
        "start",
    )


def _read_range_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, row in enumerate(batch.to_pylist(), start=1):
            with open_file(row["file_path"]) as file:
                contents.append(file.read_at(row["end"] - row["start"], row["start"]))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                batch_slice = batch[rows_read - len(contents) : rows_read]
                yield batch_slice.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def read_ranges(ranges: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Add a `content` column with the bytes of each `file_path` from `start` to `end`."""
    schema = StructType([*ranges.schema, StructField("content", BinaryType())])
    return repartition_ranges(ranges, num_partitions).mapInArrow(
        _read_range_batches, schema.toNullable()
    )
