"""MinHash signatures over character shingles, hashed to one LSH key per band.

Signatures use one-permutation hashing: a shingle's hash selects a bin, and each bin keeps its
minimum hash. Densification fills each empty bin from the first non-empty bin in its own random
probe order (Shrivastava, 2017). The probability that two texts collide in a bin then equals their
Jaccard similarity, as it would with one hash function per bin.
"""

from functools import reduce

import numpy as np
import pyarrow as pa

from ledger_risk.llm.batches import split_into_chunks
from ledger_risk.llm.text_arrays import HASH_MULTIPLIER_32, to_code_points, mix_hashes

_EMPTY_SLOT = np.iinfo(np.uint32).max

# Hash text in chunks small enough for the intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 128 << 10


def _build_densification_tables(random_matrix: np.ndarray) -> list[np.ndarray]:
    """Build one lookup table per eight bins, mapping their occupancy mask to each bin's best donor.

    An entry packs the donor's rank in the target bin's probe order into the high bits and the
    donor's index into the low bits. Each bin ranks itself first.
    """
    num_bins = len(random_matrix)
    ranks = np.where(np.eye(num_bins), 0, random_matrix).argsort(axis=0).argsort(axis=0)
    entries = ranks << num_bins.bit_length() | np.arange(num_bins)[:, None]
    entries = entries.astype(np.min_scalar_type(entries.max()))
    masks = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    return [
        np.where(masks[:, : len(group), None], group, entries.max()).min(axis=1)
        for group in np.split(entries, range(8, num_bins, 8))
    ]


class MinHashLsh:
    """Computes `num_bands` LSH keys per text, each from `rows_per_band` MinHash values."""

    def __init__(self, shingle_size: int, num_bands: int, rows_per_band: int):
        self._width = shingle_size
        self._size = num_bands * rows_per_band
        random_matrix = mix_hashes(
            np.arange(1, self._size**2 + 1, dtype=np.uint64)
        ).reshape(self._size, -1)
        self._tables = _build_densification_tables(random_matrix)
        self._factors = (random_matrix[0] | np.uint64(1)).reshape(
            num_bands, rows_per_band
        )

    def _least_hashes(self, texts: pa.Array) -> np.ndarray:
        code_points, offsets = to_code_points(texts)
        hashes = code_points * HASH_MULTIPLIER_32
        for shift in range(1, self._width):
            hashes[:-shift] += code_points[shift:]
            hashes *= HASH_MULTIPLIER_32
        hashes ^= hashes >> 16
        hashes *= HASH_MULTIPLIER_32
        bin_indices = np.repeat(np.arange(len(texts)) * self._size, np.diff(offsets))
        bin_indices += (hashes >> 16) * self._size >> 16
        # Mask positions too close to the end of a text to start a full shingle.
        hashes[offsets[1:, None] - np.arange(1, self._width)] = _EMPTY_SLOT
        min_hashes = np.full(len(texts) * self._size, _EMPTY_SLOT, np.uint32)
        np.minimum.at(min_hashes, bin_indices, hashes)
        return min_hashes.reshape(-1, self._size)

    def _signatures(self, texts: pa.Array) -> np.ndarray:
        min_hashes = self._least_hashes(texts)
        occupancy_masks = np.packbits(min_hashes != _EMPTY_SLOT, axis=1).T
        candidates = (
            table.take(mask, axis=0)
            for table, mask in zip(self._tables, occupancy_masks)
        )
        donor_bins = reduce(np.minimum, candidates) & (1 << self._size.bit_length()) - 1
        return min_hashes.take(
            donor_bins + np.arange(0, min_hashes.size, self._size)[:, None]
        )

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return one signed 64-bit key per text and band. Every text must have at least one shingle."""
        signatures = (
            self._signatures(texts[chunk])
            for chunk in split_into_chunks(texts, _CHUNK_BYTES)
        )
        banded = (matrix.reshape(-1, *self._factors.shape) for matrix in signatures)
        return np.concatenate(
            [np.vecdot(bands, self._factors) for bands in banded]
        ).view(np.int64)
