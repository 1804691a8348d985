"""Tests for jump consistent hashing against the reference algorithm, and for shard invariants."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ledger_risk.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import make_documents_df, preserves_extra_columns


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    random_keys = [rng.getrandbits(64) - 2**63 for _ in range(500)]
    keys = sorted([0, -1, 2**63 - 1, -(2**63), *random_keys])
    shard_counts = [1, 2, 24, 1_000, 2**31 - 1]
    keys_df = make_df(spark, [(key,) for key in keys], "key bigint")
    result_df = keys_df.select(
        "key", *(jump_hash(col("key"), n).alias(f"of_{n}") for n in shard_counts)
    )
    assert collect_sorted_rows(result_df) == [
        (key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys
    ]


def test_resharding_moves_rows_evenly_and_only_to_new_shards(spark):
    moved_rows = collect_sorted_rows(
        find_rows_to_move(spark.range(30_000).toDF("doc_id"), 24, 30), "new_shard"
    )
    shard_sizes = Counter(shard for (shard,) in moved_rows)
    assert shard_sizes.keys() == set(range(24, 30))
    assert all(850 < size < 1_150 for size in shard_sizes.values())


def test_slots_are_contiguous_and_independent_of_partitioning(spark, configure):
    rows = [(n, "text") for n in range(300)] + [(None, str(n)) for n in range(200)]
    docs_df = make_documents_df(
        spark, [*rows, *[(7, "text")] * 5, (8, None), (9, ""), (10, "x" * 10**6)]
    )

    def build_sharded_df():
        return assign_shards(docs_df, 5, tie_breakers=["text"])

    assignments = collect_sorted_rows(
        build_sharded_df(), "shard", "slot", "doc_id", "text"
    )
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for shard, slot, doc_id, _ in assignments:
        slots_by_shard[shard].append(slot)
        shards_by_doc[doc_id].add(shard)
    assert len(assignments) == docs_df.count() and preserves_extra_columns(
        build_sharded_df()
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shards) == 1 for shards in shards_by_doc.values())
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        collect_sorted_rows(build_sharded_df(), "shard", "slot", "doc_id", "text")
        == assignments
    )


@pytest.mark.usefixtures("many_slices")
def test_write_shards_sorts_rows_by_slot(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(None, None), (7, ""), *((n, "text") for n in range(300))]
    )
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    written_rows = [
        (int(file.parent.name.removeprefix("shard=")), doc_id)
        for file in files
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assignments = collect_sorted_rows(
        assign_shards(docs_df, 3), "shard", "slot", "doc_id"
    )
    assert len(files) > 3 and written_rows == [
        (shard, doc_id) for shard, _, doc_id in assignments
    ]


def test_jump_hash_rejects_zero_shards():
    with pytest.raises(ValueError, match="number of shards"):
        jump_hash(None, 0)
