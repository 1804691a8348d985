"""Remove exact and near-duplicate lines across a corpus.

Each line gets a MinHash signature over its character shingles. Lines that share an LSH band are
candidates, candidates are verified by exact Jaccard similarity, and only the first line of each
connected component is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    first,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ledger_risk.llm.banding import MinHashLsh
from ledger_risk.llm.batches import split_into_chunks
from ledger_risk.llm.linking import (
    JaccardVerifier,
    exact_threshold,
    build_candidate_groups,
    find_verified_components,
)
from ledger_risk.llm.postings import KEY_DTYPE, find_shared_postings
from ledger_risk.llm.shingles import character_shingles
from ledger_risk.llm.text_arrays import split_bytes_at, lengths_to_offsets
from ledger_risk.operators.grouped import unique_column_name, with_group_aggregates
from ledger_risk.sources.scratch import Workspace

# Columns that locate a line: the document's id and text hash, the line's byte offset and length
# packed into the high and low 32 bits of a long, and the document's line count.
_LOCATION_COLUMNS = ("doc_id", "digest", "span", "n_lines")


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity and LSH settings for line deduplication.

    Attributes:
        shingle_chars: Characters per shingle. Shorter lines only match exact duplicates.
        similarity: Minimum Jaccard similarity for two lines to be duplicates.
        bands: Number of bands per signature.
        band_rows: Number of hash values per band.
        block_bytes: Target bytes of text per verification block.
    """

    shingle_chars: int = 5
    similarity: float = 0.8
    bands: int = 24
    band_rows: int = 7
    block_bytes: int = 256 << 10

    def recall(self, similarity: float) -> float:
        """Return a pair's probability of being a candidate (default: 99.6% at 0.8, 99.99% at 0.85)."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def banding(self) -> MinHashLsh:
        """Return the MinHash LSH scheme that computes each line's band keys."""
        return MinHashLsh(self.shingle_chars, self.bands, self.band_rows)


def _text_digest() -> Column:
    return xxhash64(col("text").cast("string")).alias("digest")


def _identity(digest: Column | str) -> Column:
    """Build a null-safe join key from the document id and text hash."""
    return struct("doc_id", digest).alias("identity")


def _split_lines(
    docs: pa.RecordBatch, config: LineDedupConfig, lsh: MinHashLsh
) -> pa.RecordBatch:
    doc_lines = pc.split_pattern(docs["text"], "\n")
    lines = doc_lines.flatten()
    doc_indices = pc.list_parent_indices(doc_lines).to_numpy()
    bounds = doc_lines.offsets.to_numpy()
    lengths = pc.binary_length(lines).to_numpy()
    offsets = lengths_to_offsets(lengths + 1)
    encoded = lines.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, encoded)), KEY_DTYPE)
    is_blank = pc.ascii_is_space(lines).to_numpy(zero_copy_only=False) | (lengths == 0)
    has_keys = ~is_blank & (pc.utf8_length(lines).to_numpy() >= config.shingle_chars)
    keys = lsh.keys(lines.filter(has_keys)).tobytes()
    key_offsets = lengths_to_offsets(has_keys) * config.bands * KEY_DTYPE.itemsize
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "digest": docs["digest"].take(doc_indices),
            "span": (offsets[:-1] - offsets[bounds[doc_indices]]) << 32 | lengths,
            "n_lines": np.diff(bounds).astype(np.int64)[doc_indices],
            "high": hashes[0::2],
            "low": hashes[1::2],
            "is_blank": is_blank,
            "keys": split_bytes_at(keys, key_offsets).cast(pa.binary()),
        }
    )


def _extract_line(text_bytes: Column, span: Column) -> Column:
    start = shiftright(span, 32)
    length = span.bitwiseAND(lit(2**32 - 1))
    return substring(text_bytes, start.cast("int") + 1, length.cast("int")).cast(
        "string"
    )


def _get_distinct_lines(texts: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the first location and band `keys` of each distinct line, keeping all blank lines."""
    lsh = config.banding()

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_into_chunks(batch["text"]):
                yield _split_lines(batch[chunk], config, lsh)

    schema = f"""doc_id {dict(texts.dtypes)["doc_id"]}, digest long, span long, n_lines long,
        high long, low long, is_blank boolean, keys binary"""
    location = struct(*_LOCATION_COLUMNS)
    lines = texts.mapInArrow(split_batches, schema)
    by_hash = lines.groupBy("high", "low", when(col("is_blank"), location))
    first_lines = by_hash.agg(
        F.min(location).alias("place"), first("keys").alias("keys")
    )
    return first_lines.select("place.*", "keys")


def _find_shared_buckets(
    lines: DataFrame, config: LineDedupConfig, workspace: Workspace
) -> DataFrame:
    """Return the LSH buckets that contain more than one of the materialized `lines`."""
    postings = workspace.store(
        find_shared_postings(lines, lines.count() * config.bands)
    )
    with_sizes = with_group_aggregates(postings, ["key"], length=count("*"))
    centrality = F.sum("length").over(Window.partitionBy("item"))
    buckets = workspace.store(
        with_sizes.select("key", "item", centrality.alias("centrality"))
    )
    workspace.release(postings)
    return buckets


def _group_by_document(lines: DataFrame, agg_expr: Column) -> DataFrame:
    """Group `lines` by `place.identity` and return `agg_expr` as the `gathered` column."""
    # A document's lines are spread across partitions, so map-side aggregation saves nothing.
    # Flat key columns sort much faster than a struct.
    flattened = lines.select("*", "place.identity.*").repartition("digest", "doc_id")
    grouped = flattened.groupBy("digest", "doc_id").agg(agg_expr.alias("gathered"))
    return grouped.selectExpr("struct(doc_id, digest) AS identity", "gathered")


def _with_line_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `lines` to their documents and return each line's `item`, location and `text`."""
    locations = lines.select(_identity("digest"), "item", *_LOCATION_COLUMNS).hint(
        "shuffle_hash"
    )
    encoded = texts.select(_identity("digest"), col("text").cast("binary"))
    line = _extract_line(col("text"), col("span"))
    joined = locations.join(encoded, "identity").withColumn("text", line)
    return joined.dropDuplicates(["item", "identity"]).drop("identity")


def _get_retained_spans(lines: DataFrame, linked_lines: DataFrame) -> DataFrame:
    """Collect the spans of `lines` by document, keeping only the first line of each `component`."""
    first_lines = linked_lines.groupBy("component").agg(
        F.min(struct(*_LOCATION_COLUMNS)).alias("place")
    )
    locations = (
        lines.selectExpr(*_LOCATION_COLUMNS, "'distinct' AS role")
        .union(linked_lines.selectExpr(*_LOCATION_COLUMNS, "'linked'"))
        .union(first_lines.selectExpr("place.*", "'first'"))
    )

    def collect_spans(role: str) -> Column:
        return collect_list(when(col("role") == role, col("span")))

    retained = array_except(
        collect_spans("distinct"),
        array_except(collect_spans("linked"), collect_spans("first")),
    )
    # A document's lines are spread across partitions, so map-side aggregation saves nothing.
    by_document = locations.repartition("digest", "doc_id").groupBy(
        "digest", "doc_id", "n_lines"
    )
    doc_spans = by_document.agg(sort_array(retained).alias("spans"))
    return doc_spans.select(
        _identity("digest"), struct("spans", "n_lines").alias("kept")
    )


def _get_retained_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each document's `identity` and `kept` spans. Documents with none may be absent."""
    shingles = partial(character_shingles, config.shingle_chars)
    verifier = JaccardVerifier(
        shingles, exact_threshold(config.similarity), config.block_bytes
    )
    texts = docs.select("doc_id", _text_digest(), col("text").cast("string")).dropna(
        subset="text"
    )
    with Workspace(docs.sparkSession) as workspace:
        # Materialize the generated ids before use so that a task retry cannot change them.
        with_ids = _get_distinct_lines(texts, config).withColumn(
            "item", monotonically_increasing_id()
        )
        lines = workspace.store(with_ids)
        members = workspace.store(
            build_candidate_groups(_find_shared_buckets(lines, config, workspace))
        )
        candidate_lines = lines.join(members.hint("shuffle_hash"), "item", "left_semi")
        candidates = workspace.store(_with_line_text(candidate_lines, texts))
        components = find_verified_components(
            members, candidates.drop(*_LOCATION_COLUMNS), verifier, workspace
        )
        return workspace.keep(
            _get_retained_spans(lines, candidates.join(components, "item"))
        )


def _concat_lines(text: Column, spans: Column) -> Column:
    def concat_spans(text_bytes: Column) -> Column:
        return concat_ws(
            "\n", transform(spans, lambda span: _extract_line(text_bytes, span))
        )

    # Bind the text to a lambda argument so it is encoded once rather than once per span.
    return transform(array(text.cast("binary")), concat_spans)[0]


def drop_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Rewrite `text`, keeping one line from each group of exact or near-duplicate lines.

    The first occurrence is kept, ordered by `doc_id` (nulls first) and then by position, so
    duplicates within a document are also removed. Text is split on line feeds, and whole lines are
    compared without normalization. Exact duplicates are detected by a 128-bit hash. Blank lines
    are always kept.

    No rows are dropped: a document that loses all its lines gets empty text. Null text stays null
    and has zero lines. Rows with the same id and text count as one document and get the same
    result; rows that only share an id are ordered by text hash. An empty input returns an empty
    result.

    Returns:
        The documents with deduplicated `text`, the original line count `n_lines`, and the number
        of lines removed, `n_removed`.
    """
    key_col = unique_column_name(docs, "_identity")
    retained_col = unique_column_name(docs, "_kept")
    retained = (
        _get_retained_lines(docs, config)
        .toDF(key_col, retained_col)
        .hint("shuffle_hash")
    )
    joined = docs.withColumn(key_col, _identity(_text_digest())).join(
        retained, key_col, "left"
    )
    text = col("text").cast("string")
    spans = col(retained_col)["spans"]
    n_lines = coalesce(
        col(retained_col)["n_lines"], array_size(split(text, "\n")), lit(0)
    )
    n_removed = n_lines - zeroifnull(array_size(spans))
    output_columns = {
        "text": when(n_removed > 0, _concat_lines(text, spans)).otherwise(text),
        "n_lines": n_lines,
        "n_removed": n_removed,
    }
    return joined.withColumns(output_columns).drop(key_col, retained_col)
