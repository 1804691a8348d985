"""Detect and remove benchmark contamination in a training corpus.

The hashes of the benchmark's word windows (n-grams) are broadcast. Tasks hash every window in their
documents and verify each match against the benchmark's words, so the corpus is never shuffled.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array_size, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from ledger_risk.llm.batches import apply_to_text, broadcast
from ledger_risk.llm.text_arrays import ALPHANUMERIC, Words, window_hashes
from ledger_risk.operators.grouped import unique_column_name
from ledger_risk.sources.scratch import Workspace

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per broadcast; the resulting index is about six times as large.
BROADCAST_BYTES = 16 << 20

_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "start", "end")}
)
_CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class _WindowSet:
    """An index of the word windows in a set of benchmark items, sorted by `hashes`.

    Attributes:
        words: The words of all items.
        item_ids: The ID of each item.
        widths: The window size of each item, in words.
        firsts: The index of each window's first word.
        items: The index of each window's item.
        occupied: A bitmap of hash prefixes, used as a prefilter that rejects most probes.
    """

    words: pa.Array
    item_ids: list[str | None]
    widths: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    items: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> "_WindowSet":
        words = Words.of(benchmark["text"].combine_chunks(), ALPHANUMERIC)
        widths = np.minimum(np.diff(words.bounds), window)
        positions = np.arange(len(words.hashes), dtype=np.int32)
        item_indices = words.texts_at(positions).astype(np.int32)
        starts = positions[
            positions + widths[item_indices] <= words.bounds[item_indices + 1]
        ]
        hashes = np.zeros(len(starts), np.uint64)
        for width in set(widths.tolist()) - {0}:
            mask = widths[item_indices[starts]] == width
            hashes[mask] = window_hashes(words.hashes, width)[starts[mask]]
        order = np.argsort(hashes)
        hashes, starts = hashes[order], starts[order]
        occupied = np.zeros(1 << max(len(hashes).bit_length() + 2, 18), bool)
        item_ids = benchmark["item_id"].to_pylist()
        windows = cls(
            words.values,
            item_ids,
            widths,
            hashes,
            starts,
            item_indices[starts],
            occupied,
        )
        occupied[windows._slots(hashes)] = True
        return windows

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(65 - len(self.occupied).bit_length())).view(
            np.int64
        )

    def positions_in(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the `hashes` that are in the set."""
        candidates = np.flatnonzero(self.occupied[self._slots(hashes)])
        probes = hashes[candidates]
        return candidates[
            self.hashes.searchsorted(probes) < self.hashes.searchsorted(probes, "right")
        ]

    def owners(
        self, words: tuple[bytes, ...], window_hash: np.uint64
    ) -> frozenset[str | None]:
        """Return the IDs of the items with a window that exactly matches `words`."""
        hash_range = slice(
            *(self.hashes.searchsorted(window_hash, side) for side in ("left", "right"))
        )
        return frozenset(
            self.item_ids[item]
            for start, item in zip(
                self.firsts[hash_range].tolist(), self.items[hash_range].tolist()
            )
            if tuple(self.words[start : start + self.widths[item]].to_pylist()) == words
        )


def _find_hash_matches(windows: _WindowSet, words: Words) -> dict[int, list[tuple]]:
    """Map each text's index to the (first word, end word, hash) of its windows with a hash match."""
    matches = defaultdict(list)
    for width in np.unique(windows.widths[windows.widths > 0]).tolist():
        hashes = window_hashes(words.hashes, width)
        positions = windows.positions_in(hashes)
        for position, row in zip(
            positions.tolist(), words.texts_at(positions).tolist()
        ):
            if position + width <= words.bounds[row + 1]:
                first_word = position - words.bounds[row]
                matches[row].append((first_word, first_word + width, hashes[position]))
    return matches


def _scan(shared: Broadcast, texts: pa.Array, earlier: pa.Array) -> pa.Array:
    """Merge the verified matches for one benchmark shard into the results of `earlier` passes."""
    windows = shared.value
    words = Words.of(texts, ALPHANUMERIC)
    lookup_item_ids = cache(windows.owners)
    results = [
        previous or {"n_words": word_count, "item_ids": [], "spans": []}
        for previous, word_count in zip(
            earlier.to_pylist(), np.diff(words.bounds).tolist()
        )
    ]
    for row, matches in _find_hash_matches(windows, words).items():
        result = results[row]
        doc_words = words.of_text(row)
        is_hit = np.zeros(len(doc_words), np.int8)
        item_id_sets = set()
        for span in result["spans"]:
            is_hit[span["first_word"] : span["end_word"]] = 1
        for first, end, window_hash in matches:
            if item_ids := lookup_item_ids(tuple(doc_words[first:end]), window_hash):
                is_hit[first:end] = 1
                item_id_sets.add(item_ids)
        starts, ends = words.character_spans(row, texts[row].as_py())
        runs = np.flatnonzero(np.diff(is_hit, prepend=0, append=0)).reshape(-1, 2)
        result["spans"] = [
            {
                "first_word": first,
                "end_word": end,
                "start": starts[first],
                "end": ends[end - 1],
            }
            for first, end in runs.tolist()
        ]
        result["item_ids"] = sorted(
            set(result["item_ids"]).union(*item_id_sets) - {None}
        )
    return pa.array(results, _CONTAMINATION_TYPE)


def _with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    broadcast_bytes: int,
    output_col: str,
) -> DataFrame:
    """Split the benchmark into broadcast-sized shards and scan the documents once per shard."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    total_bytes = items.selectExpr(
        "sum(octet_length(concat_ws('', item_id, text)) + 1)"
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / broadcast_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    scanned = docs.withColumn(
        output_col, lit(None).cast(from_arrow_type(_CONTAMINATION_TYPE))
    )
    with Workspace(docs.sparkSession) as workspace:
        checkpoints = []
        for remaining in reversed(range(num_shards)):
            windows = _WindowSet.of(
                items.where(shard_id == remaining).toArrow(), window
            )
            windows_bc = broadcast(docs.sparkSession, windows)
            contamination = apply_to_text(
                partial(_scan, windows_bc), _CONTAMINATION_TYPE, col(output_col)
            )
            scanned = scanned.withColumn(output_col, contamination)
            if remaining:
                scanned = (
                    workspace.store(scanned)
                    if remaining > 1
                    else workspace.keep(scanned)
                )
                workspace.release(*checkpoints)
                windows_bc.unpersist()
                checkpoints = [scanned]
    return scanned


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words in each document that are part of a window matching a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A window is `window` consecutive words of an item, or the whole item if it is shorter. Null
    documents and items have no words. Each row is evaluated independently on its full text, so IDs,
    ties and duplicates have no effect. Items that share an ID are reported once; items with a null
    ID flag words but are not reported. An empty benchmark flags nothing, and an empty input gives
    an empty result.

    Args:
        docs: The training documents.
        benchmark: Benchmark items with `item_id` and `text` columns.
        window: The number of words in a window.
        broadcast_bytes: Larger benchmarks are sharded, costing one corpus pass per shard.

    Returns:
        The documents with `n_words`, the flagged word count `n_hit`, the sorted matching
        `item_ids`, and the flagged `spans`. Spans have word offsets (`first_word`, `end_word`) and
        code point offsets (`start`, `end`), with exclusive ends.
    """
    temp_col = unique_column_name(docs, "_findings")
    contamination = col(temp_col)
    hit_count = aggregate(
        contamination["spans"],
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    output_cols = {name: contamination[name] for name in _CONTAMINATION_TYPE.names} | {
        "n_hit": hit_count
    }
    scanned = _with_contamination(docs, benchmark, window, broadcast_bytes, temp_col)
    return scanned.withColumns(output_cols).drop(temp_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving the input schema."""
    temp_col = unique_column_name(docs, "_findings")
    scanned = _with_contamination(docs, benchmark, window, BROADCAST_BYTES, temp_col)
    return scanned.where(array_size(col(temp_col)["spans"]) == 0).drop(temp_col)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = []
    for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist()):
        starts, ends = [0, *(span["end"] for span in doc_spans)], [
            *(span["start"] for span in doc_spans),
            None,
        ]
        cleaned.append(
            text and "".join(text[start:end] for start, end in zip(starts, ends))
        )
    return pa.array(cleaned, pa.string())


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans flagged by `find_contamination` from `text`, keeping all documents."""
    temp_col = unique_column_name(docs, "_findings")
    scanned = _with_contamination(docs, benchmark, window, BROADCAST_BYTES, temp_col)
    cleaned = apply_to_text(_remove_spans, pa.string(), col(temp_col)["spans"])
    return scanned.withColumn("text", cleaned).drop(temp_col)
