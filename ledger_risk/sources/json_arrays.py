"""Split files that each contain one JSON array into chunks at top-level commas.

Whether a comma is top-level depends on all preceding quotes and brackets. Each byte range is
therefore scanned for both possible initial states, outside or inside a string, and cumulative sums
over the file's ranges then determine which state applies.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lead, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from ledger_risk.sources.arrow_files import (
    split_into_byte_ranges,
    open_file,
    repartition_ranges,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A range's net nesting depth change, and the relative depth and offset of its first outermost comma.
_SCAN_CASE_TYPE = pa.struct(
    {"descent": pa.int64(), "depth": pa.int64(), "comma": pa.int64()}
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size": pa.int64(),
        "start": pa.int64(),
        "quotes": pa.int64(),
        "cases": pa.list_(_SCAN_CASE_TYPE),
    }
)

_LOOKBACK_BYTES = 4096


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes `offset`."""
    backslash_count, stripped = 0, b""
    while offset and not stripped:
        chunk = file.read_at(
            min(offset, _LOOKBACK_BYTES), max(offset - _LOOKBACK_BYTES, 0)
        )
        stripped = chunk.rstrip(b"\\")
        backslash_count = backslash_count + len(chunk) - len(stripped)
        offset = offset - len(chunk)
    return backslash_count % 2 == 1


def _summarize_range(span: dict) -> dict:
    with open_file(span["file_path"]) as file:
        start_offset = span["start"] + _is_escaped(file, span["start"])
        data = file.read_at(span["end"] - start_offset, start_offset)
    byte_values = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    token_offsets = np.flatnonzero(
        np.isin(np.arange(256), list(b'"[]{},'))[byte_values]
    )
    tokens = byte_values[token_offsets]
    quote_counts = np.cumsum(tokens == ord('"'))
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int8) - np.isin(
        tokens, list(b"]}")
    )
    cases = []
    for is_unquoted in (quote_counts % 2 == 0, quote_counts % 2 == 1):
        depths = np.cumsum(depth_deltas * is_unquoted)
        commas = np.flatnonzero(is_unquoted & (tokens == ord(",")))
        cases.append({"descent": depth_deltas[is_unquoted].sum()})
        if len(commas):
            outermost_idx = commas[depths[commas].argmin()]
            cases[-1] |= {
                "depth": depths[outermost_idx],
                "comma": start_offset + token_offsets[outermost_idx],
            }
    return span | {"quotes": quote_counts[-1:].sum(), "cases": cases}


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(_summarize_range, batch.to_pylist())), _SUMMARY_SCHEMA
        )


def split_json_arrays(
    files: DataFrame, range_bytes: int, num_partitions: int | None = None
) -> DataFrame:
    """Split each file into chunks of about `range_bytes`, excluding the commas at the split points.

    A file is a single valid array if and only if every chunk is a valid array once brackets are
    added at its split points, and no chunk next to a split point is empty. Parsing the chunks
    therefore also validates the split points.

    Returns:
        `file_path`, the file `size`, and the `start` and `end` offsets of each chunk.
    """
    large_files = files.where(col("size") > range_bytes)
    ranges = repartition_ranges(
        split_into_byte_ranges(large_files, range_bytes), num_partitions
    )
    file_window = Window.partitionBy("file_path").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    starts_in_string = (zeroifnull(F.sum("quotes").over(preceding_window)) % 2).cast(
        "int"
    )
    split_points = (
        ranges.mapInArrow(_summarize_batches, from_arrow_schema(_SUMMARY_SCHEMA))
        .withColumn("actual", get("cases", starts_in_string))
        .withColumn(
            "depth",
            F.sum("actual.descent").over(preceding_window) + col("actual.depth"),
        )
        .where("depth = 1")
        .selectExpr("file_path", "size", "actual.comma + 1 AS start")
    )
    chunk_starts = files.selectExpr("file_path", "size", "0L AS start").union(
        split_points
    )
    return chunk_starts.withColumn(
        "end", coalesce(lead("start").over(file_window) - 1, "size")
    )
