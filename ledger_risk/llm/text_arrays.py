"""Flat array representations of words and characters for vectorized hashing of text batches."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers with well-distributed bits, close to 2^64 and 2^32 divided by the golden ratio.
HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)


def build_byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table with 1 for each byte value that matches `pattern`."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Two definitions of a word: a run of anything except ASCII whitespace, or a run of ASCII letters,
# digits and non-ASCII characters.
NON_SPACE = build_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def byte_class_mask(data: bytes, byte_class: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that match a `build_byte_class` table."""
    return np.frombuffer(data.translate(byte_class), bool)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate binary or UTF-8 values into bytes and offsets, treating nulls as empty."""
    encoded = values.cast(pa.large_binary()).fill_null(b"")
    data = b"".join(encoded.to_numpy(zero_copy_only=False))
    return data, lengths_to_offsets(pc.binary_length(encoded).to_numpy())


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of `texts`, which must not contain nulls."""
    strings = texts.to_numpy(zero_copy_only=False)
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )


def split_bytes_at(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive byte `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche bit mixer to unsigned 64-bit values in place."""
    hashes *= HASH_MULTIPLIER_64
    hashes ^= hashes >> np.uint64(32)
    hashes *= HASH_MULTIPLIER_64
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each full sliding window of `width` values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = values[:num_windows].astype(np.uint64)
    for offset in range(1, width):
        hashes *= HASH_MULTIPLIER_64
        hashes += values[offset : offset + num_windows]
    return mix_hashes(hashes)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as one flat sequence, with ASCII letters lowercased.

    Attributes:
        values: The UTF-8 bytes of each word.
        numbers: The index of each word in the batch's dictionary of distinct words.
        hashes: A 64-bit hash of each word.
        bounds: The index of each text's first word, followed by the total word count.
        starts: The byte offset of each word in the concatenated texts.
        offsets: The byte offset of each text in the concatenated texts.
    """

    values: pa.Array
    numbers: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        """Split texts into words, the maximal runs of `word_bytes`. Null texts have no words."""
        data, offsets = concat_bytes(texts)
        in_word = byte_class_mask(data, word_bytes)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        edges = np.flatnonzero(is_boundary)
        is_word = in_word[edges[:-1]]
        values = split_bytes_at(data.lower(), edges).filter(is_word)
        starts = edges[:-1][is_word]
        encoded = values.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        word_ids = encoded.indices.to_numpy()
        bounds = np.searchsorted(starts, offsets)
        return cls(values, word_ids, hashes[word_ids], bounds, starts, offsets)

    def of_text(self, text_index: int) -> list[bytes]:
        """Return the words of the text at `text_index`."""
        words = self.values[self.bounds[text_index] : self.bounds[text_index + 1]]
        return words.to_numpy(zero_copy_only=False).tolist()

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word in `positions`."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def character_spans(
        self, text_index: int, text: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word in one text, in code points."""
        word_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
        starts = self.starts[word_slice] - self.offsets[text_index]
        ends = starts + pc.binary_length(self.values[word_slice]).to_numpy()
        continuations = np.flatnonzero(
            np.frombuffer(text.encode(), np.uint8) >> 6 == 0b10
        )
        return tuple(
            pos - np.searchsorted(continuations, pos) for pos in (starts, ends)
        )
