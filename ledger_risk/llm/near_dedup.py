"""Detect near-duplicate documents using bottom-k MinHash sketches.

A sketch holds the k smallest values of a single hash function over a document's word shingles. An
inverted index on these values finds documents with overlapping sketches. Each pair's similarity is
estimated from the sketch of its union, and pairs that pass are verified on their full shingle sets.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    floor,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from ledger_risk.llm.batches import apply_to_text
from ledger_risk.llm.linking import (
    JaccardVerifier,
    exact_threshold,
    build_candidate_groups,
    find_verified_components,
)
from ledger_risk.llm.postings import KEY_DTYPE, find_shared_postings
from ledger_risk.llm.shingles import word_shingles
from ledger_risk.llm.text_arrays import (
    NON_SPACE,
    Words,
    lengths_to_offsets,
    sorted_unique,
    window_hashes,
)
from ledger_risk.operators.grouped import unique_column_name, with_group_aggregates
from ledger_risk.sources.scratch import Workspace

_SKETCH_TYPE = pa.struct({"n_shingles": pa.int64(), "sketch": pa.binary()})


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and sketch settings for near-duplicate document detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text is treated as a single shingle.
        similarity: Minimum Jaccard similarity for two documents to be near duplicates.
        sketch_size: The k of the bottom-k sketches.
        miss_rate: Maximum false negative rate of the estimate for a pair exactly at the threshold.
        block_bytes: Target bytes of text per verification block.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketch_size: int = 128
    miss_rate: float = 1e-7
    block_bytes: int = 2 << 20

    def least_estimate(self) -> float:
        """Return the estimate cutoff that misses at most `miss_rate` of pairs at the threshold."""
        k = self.sketch_size
        p = exact_threshold(self.similarity)
        tail_prob = 0
        for n_shared in range(k):
            tail_prob += (
                math.comb(k, n_shared) * p**n_shared * (1 - p) ** (k - n_shared)
            )
            if tail_prob > self.miss_rate:
                return n_shared / k
        return 1.0


def _compute_sketches(rule: NearDedupConfig, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, NON_SPACE)
    width = rule.shingle_words
    shingle_hashes = window_hashes(words.hashes, width)
    sizes = []
    sketches = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            hashes = shingle_hashes[start : end - width + 1]
        else:
            hashes = window_hashes(words.hashes[start:end], max(end - start, 1))
        distinct = sorted_unique(hashes.view(KEY_DTYPE))
        sizes.append(len(distinct))
        sketches.append(distinct[: rule.sketch_size].tobytes())
    columns = [pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())]
    return pa.StructArray.from_arrays(columns, type=_SKETCH_TYPE)


def estimate_similarities(
    sketch: bytes, other_sketches: list[bytes], sketch_size: int
) -> np.ndarray:
    """Estimate each Jaccard similarity as the fraction of the union's bottom k in both sketches."""
    query = np.frombuffer(sketch, KEY_DTYPE)
    values = np.frombuffer(b"".join(other_sketches), KEY_DTYPE)
    sizes = np.array([len(other) // KEY_DTYPE.itemsize for other in other_sketches])
    starts = lengths_to_offsets(sizes)[:-1]
    rank_in_query = np.searchsorted(query, values)
    is_shared = query.take(rank_in_query, mode="clip") == values
    unshared_cumsum = lengths_to_offsets(~is_shared)
    rank_in_union = (
        rank_in_query + unshared_cumsum[:-1] - np.repeat(unshared_cumsum[starts], sizes)
    )
    union_sizes = len(query) + unshared_cumsum[starts + sizes] - unshared_cumsum[starts]
    shared_counts = np.add.reduceat(
        is_shared & (rank_in_union < sketch_size), starts, dtype=np.int64
    )
    return shared_counts / np.minimum(union_sizes, sketch_size)


def _build_jaccard_verifier(rule: NearDedupConfig) -> JaccardVerifier:
    min_estimate = rule.least_estimate()

    def prefilter(row: dict, candidates: list[dict]) -> np.ndarray:
        other_sketches = [candidate["sketch"] for candidate in candidates]
        return (
            estimate_similarities(row["sketch"], other_sketches, rule.sketch_size)
            >= min_estimate
        )

    shingles = partial(word_shingles, rule.shingle_words)
    return JaccardVerifier(
        shingles, exact_threshold(rule.similarity), rule.block_bytes, prefilter
    )


def _identity() -> Column:
    """Build a null-safe join key from the document id and text digest."""
    digest = unhex(md5(coalesce(col("text").cast("string"), lit(""))))
    return struct("doc_id", digest.alias("digest"))


def _build_inverted_index(
    sketches: DataFrame, rule: NearDedupConfig, workspace: Workspace
) -> DataFrame:
    """Build posting lists so that any two distinct texts that can pass the estimate share a list.

    Uses prefix filtering: such a pair shares at least `needed` values of either sketch, so each
    text can be dropped from its `needed - 1` longest lists, which come from boilerplate, without
    losing any match.
    """
    distinct_sketches = (
        sketches.filter("n_shingles > 0")
        .groupBy("identity.digest")
        .agg(F.min("item").alias("item"), first("sketch").alias("keys"))
        .sortWithinPartitions("digest")
    )
    postings = find_shared_postings(
        distinct_sketches, sketches.count() * rule.sketch_size
    )
    sketch_length = least("n_shingles", lit(rule.sketch_size))
    min_overlaps = sketches.select(
        "item", floor(sketch_length * rule.least_estimate()).alias("needed")
    )
    item_window = Window.partitionBy("item")
    with_overlap = postings.join(min_overlaps, "item").withColumn(
        "overlap", count("*").over(item_window)
    )
    eligible = workspace.store(with_overlap.filter("overlap >= needed").drop("overlap"))
    ranked = with_group_aggregates(eligible, ["key"], length=count("*")).withColumns(
        {
            "place": F.row_number().over(item_window.orderBy(desc("length"), "key")),
            "centrality": F.sum("length").over(item_window),
        }
    )
    prefix_postings = ranked.filter("place >= needed AND length > 1")
    return workspace.store(prefix_postings.select("key", "item", "centrality"))


def _with_text(sketches: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(_identity().alias("identity"), col("text").cast("string"))
    joined = sketches.hint("shuffle_hash").join(texts, "identity")
    return joined.dropDuplicates(["identity"]).select("item", "sketch", "text")


def _cluster_documents(docs: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Materialize one row per document with `identity`, `n_shingles`, `class` and `component_id`."""
    with Workspace(docs.sparkSession) as workspace:
        sketch = apply_to_text(partial(_compute_sketches, rule), _SKETCH_TYPE)
        with_sketch = docs.select(_identity().alias("identity"), sketch.alias("found"))
        # Materialize the generated ids before use so that a task retry cannot change them.
        sketches = workspace.store(
            with_sketch.select(
                monotonically_increasing_id().alias("item"), "identity", "found.*"
            )
        )
        members = workspace.store(
            build_candidate_groups(_build_inverted_index(sketches, rule, workspace))
        )
        candidate_sketches = sketches.join(
            members.hint("shuffle_hash"), "item", "left_semi"
        )
        candidates = workspace.store(_with_text(candidate_sketches, docs))
        components = find_verified_components(
            members, candidates, _build_jaccard_verifier(rule), workspace
        )
        metadata = sketches.select("item", "identity", "identity.digest", "n_shingles")
        with_components = workspace.store(metadata.join(components, "item", "left"))
        # Only the smallest item among exact duplicates was indexed, and a component is labelled by
        # its smallest item, so the minimum per digest gives all duplicates the same cluster.
        cluster_agg = {"class": F.min(coalesce("component", "item"))}
        clustered = workspace.store(
            with_group_aggregates(with_components, ["digest"], **cluster_agg)
        )
        with_first_id = with_group_aggregates(
            clustered, ["class"], first_id=F.min("identity.doc_id")
        )
        component_expr = "if(n_shingles > 0, first_id, identity.doc_id) AS component_id"
        return workspace.keep(
            with_first_id.selectExpr("identity", "n_shingles", "class", component_expr)
        )


def find_near_duplicate_groups(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Text that is null or has no
    words has no shingles and matches nothing. Long texts are never truncated. Each input row
    produces one output row, including duplicate rows, and rows that only share an id are separate
    documents. A null id is never the `component_id` of a group that has a non-null id. Other
    columns are ignored, and an empty input returns an empty result.

    Returns:
        `doc_id`, `n_shingles`, `component_id` (the smallest id in the group) and `kept` (whether
        `doc_id` equals `component_id`).
    """
    return _cluster_documents(docs, rule).selectExpr(
        "identity.doc_id",
        "n_shingles",
        "component_id",
        "identity.doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by text digest. Among rows with the same
    id and text, the choice is arbitrary.
    """
    min_id_docs = _cluster_documents(docs, rule).filter(
        "identity.doc_id <=> component_id"
    )
    key_col = unique_column_name(docs, "_identity")
    rank_col = unique_column_name(docs, "_place")
    retained_keys = (
        min_id_docs.groupBy("class", "component_id")
        .agg(F.min("identity").alias(key_col))
        .select(key_col)
    )
    retained = docs.withColumn(key_col, _identity()).join(
        retained_keys.hint("shuffle_hash"), key_col, "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    return (
        retained.withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .drop(key_col, rank_col)
    )
