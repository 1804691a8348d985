"""Posting lists of hashed keys, filtered to the few keys shared by multiple items."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledger_risk.llm.text_arrays import (
    split_bytes_at,
    concat_bytes,
    find_run_starts,
    mix_hashes,
    sorted_unique,
)
from ledger_risk.session import get_shuffle_partitions

KEY_DTYPE = np.dtype("<i8")

_POSTING_DTYPE = np.dtype([("key", KEY_DTYPE), ("item", "<i8"), ("shared", "?")])
_POSTINGS_PER_PART = 500_000


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _pack_postings(
    postings: list[np.ndarray], partition_keys: np.ndarray, parts: int
) -> pa.RecordBatch:
    """Hash-partition postings by `partition_keys` and pack each partition into one binary blob."""
    partition_ids = (mix_hashes(partition_keys.view(np.uint64)) >> 32) * parts >> 32
    partition_ids = partition_ids.astype(np.min_scalar_type(parts))
    order = np.argsort(partition_ids, kind="stable")
    packed = np.rec.fromarrays(postings, dtype=_POSTING_DTYPE).take(order)
    starts = find_run_starts(partition_ids[order])
    blobs = split_bytes_at(
        packed.view(np.uint8), np.append(starts, len(packed)) * _POSTING_DTYPE.itemsize
    )
    blob_partition_ids = partition_ids[order[starts]].astype(np.int32)
    return pa.record_batch(
        {"part": blob_partition_ids, "parcel": blobs.cast(pa.binary())}
    )


def _partition_postings(
    parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition postings by key, salting repeated keys to avoid skew.

    Repeats in the same batch or the next are already known to be shared, so they are salted with
    their item. A hot key therefore adds only one posting per task to its own partition.
    """
    recent_keys = np.array([], KEY_DTYPE)
    for batch in batches:
        data, offsets = concat_bytes(batch["keys"])
        keys = np.frombuffer(data, KEY_DTYPE)
        items = np.repeat(
            batch["item"].to_numpy(), np.diff(offsets) // KEY_DTYPE.itemsize
        )
        order = np.argsort(keys)
        keys, items = keys[order], items[order]
        is_repeat = _is_in(keys, recent_keys)
        is_repeat[1:] |= keys[1:] == keys[:-1]
        is_shared = is_repeat | np.append(keys[:-1] == keys[1:], False)
        recent_keys = keys[is_repeat]
        yield _pack_postings(
            [keys, items, is_shared], np.where(is_repeat, keys ^ items, keys), parts
        )


def _unpack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's postings as one array, or in chunks if hot keys made it oversized."""
    buffer = bytearray()
    for batch in batches:
        buffer += b"".join(batch["parcel"].to_pylist())
        if len(buffer) >= 2 * _POSTINGS_PER_PART * _POSTING_DTYPE.itemsize:
            yield np.frombuffer(buffer, _POSTING_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, _POSTING_DTYPE)


def _find_shared_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit shared postings as soon as they are detected, keeping only one state entry per key."""
    keys = items = emitted_keys = np.array([], KEY_DTYPE)
    is_shared = np.array([], bool)
    for chunk in _unpack_postings(batches):
        emitted_keys = sorted_unique(np.concatenate([emitted_keys, keys[is_shared]]))
        pending = keys[~is_shared], items[~is_shared], is_shared[~is_shared]
        keys, items, is_shared = map(
            np.append, pending, (chunk[name] for name in _POSTING_DTYPE.names)
        )
        sorted_keys = np.sort(keys)
        shared_keys = np.concatenate(
            [emitted_keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]]
        )
        is_shared |= _is_in(keys, shared_keys)
        yield pa.record_batch({"key": keys[is_shared], "item": items[is_shared]})


def find_shared_postings(df: DataFrame, estimated_postings: int) -> DataFrame:
    """Return the postings (`key`, `item`) of all keys shared by at least two items.

    Nearly all keys in a corpus are unique. Postings are packed into binary blobs, since shuffling
    and counting them as individual rows would cost several times more.

    Args:
        df: One row per `item`, with its distinct `keys` as the bytes of `KEY_DTYPE` values. Rows
            must be materialized or sorted, so that a retried task reads them in the same order.
        estimated_postings: The approximate posting count, used to size partitions to fit in memory.
    """
    num_tasks = get_shuffle_partitions(df.sparkSession)
    parts = num_tasks * max(
        math.ceil(estimated_postings / _POSTINGS_PER_PART / num_tasks), 1
    )
    keys_df = df.select("item", "keys").filter("octet_length(keys) > 0")
    blobs_df = keys_df.mapInArrow(
        partial(_partition_postings, parts), "part int, parcel binary"
    )
    partitioned_df = blobs_df.repartitionById(num_tasks, "part")
    return partitioned_df.groupBy("part").applyInArrow(
        _find_shared_in_partition, "key long, item long"
    )
