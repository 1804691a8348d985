"""Helpers for processing Arrow batches in Python tasks in chunks of bounded size."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

# Per-row overhead added to each text's size, which also bounds the number of rows in a chunk.
ROW_BYTES = 64

_CHUNK_BYTES = 1 << 20
_OUTPUT_BATCH_BYTES = 4 << 20


class _PickleWithCode:
    """Wrapper that unpickles to `value`, even where its class cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package together with its class definition."""
    return spark.sparkContext.broadcast(_PickleWithCode(value))


def split_into_chunks(texts: pa.Array, size: int = _CHUNK_BYTES) -> list[slice]:
    """Split a batch into slices of whole texts, each at most `size` bytes excluding its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(ROW_BYTES)
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // size)) + 1).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def apply_to_text(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    *extra_cols: Column,
    size: int = _CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to the `text` column and any `extra_cols`, chunk by chunk."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = split_into_chunks(columns[0], size)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    udf = arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()
    return udf(col("text").cast("string"), *extra_cols)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(map(sys.getsizeof, row.values()))
        if buffer_bytes >= _OUTPUT_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition through `func`, which takes and yields rows as dictionaries."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            func(row for batch in batches for row in batch.to_pylist()), schema
        )

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
