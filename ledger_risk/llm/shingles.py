"""Build full shingle sets for exact text comparisons."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledger_risk.llm.text_arrays import (
    NON_SPACE,
    Words,
    to_code_points,
    lengths_to_offsets,
    sorted_unique,
    window_hashes,
)

_BITMAP_BITS = 4096


class ShingleSet:
    """The shingles of a text. A text shorter than the shingle width counts as a single shingle.

    Attributes:
        numbers: Sorted, distinct shingle ids. Among sets built in the same batch, two shingles
            have the same id if and only if they are equal.
        size: The number of distinct shingles.
        hashes: One hash per shingle occurrence, consistent across tasks.
        bitmap: An integer bitset in which each hash sets one bit.
    """

    def __init__(self, shingle_ids: np.ndarray, hashes: np.ndarray):
        self.numbers = sorted_unique(shingle_ids)
        self.hashes = hashes
        self.size = len(self.numbers)
        bits = np.zeros(_BITMAP_BITS, bool)
        bits[hashes & _BITMAP_BITS - 1] = True
        self.bitmap = int.from_bytes(np.packbits(bits).tobytes())

    def is_within(self, max_distance: int, other: "ShingleSet") -> bool:
        """Return whether the symmetric difference has at most `max_distance` shingles."""
        # Each differing bitmap bit implies at least one shingle in the symmetric difference.
        if (self.bitmap ^ other.bitmap).bit_count() > max_distance:
            return False
        merged = np.sort(np.concatenate([self.numbers, other.numbers]))
        return (
            len(merged) - 2 * np.count_nonzero(merged[1:] == merged[:-1])
            <= max_distance
        )

    def hashes_beyond(self, other: "ShingleSet") -> np.ndarray:
        """Return the distinct hashes that are in this set but not in `other`."""
        hashes = sorted_unique(self.hashes)
        other_hashes = np.sort(other.hashes)
        return hashes[
            other_hashes.take(other_hashes.searchsorted(hashes), mode="clip") != hashes
        ]


def _encode_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Encode each window as a base-N integer, remapping to dense ids before it can overflow."""
    num_windows = len(symbols) - width + 1
    base = int(symbols.max()) + 1
    window_ids = np.zeros(num_windows, np.int64)
    upper_bound = 1
    for offset in range(width):
        if upper_bound * base >= 2**63:
            distinct, window_ids = np.unique(window_ids, return_inverse=True)
            upper_bound = len(distinct)
        window_ids *= base
        window_ids += symbols[offset : offset + num_windows]
        upper_bound *= base
    return window_ids


def _build_shingle_sets(
    symbols: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, width: int
) -> list[ShingleSet]:
    lengths = np.diff(offsets)
    pad_positions = np.repeat(offsets[1:], np.maximum(width - lengths, 0))
    shingle_ids = _encode_windows(np.insert(symbols + 1, pad_positions, 0), width)
    hashes = window_hashes(np.insert(hashes + 1, pad_positions, 0), width).view(
        np.int64
    )
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width)).tolist()
    spans = (slice(start, end - width + 1) for start, end in pairwise(padded_offsets))
    return [ShingleSet(shingle_ids[span], hashes[span]) for span in spans]


def character_shingles(width: int, texts: pa.Array) -> list[ShingleSet]:
    """Return each text's character n-grams of size `width`. Texts must be non-empty."""
    code_points, offsets = to_code_points(texts)
    return _build_shingle_sets(code_points, code_points, offsets, width)


def word_shingles(width: int, texts: pa.Array) -> list[ShingleSet]:
    """Return each text's word n-grams of size `width`. Texts must contain at least one word."""
    words = Words.of(texts, NON_SPACE)
    return _build_shingle_sets(words.numbers, words.hashes, words.bounds, width)
