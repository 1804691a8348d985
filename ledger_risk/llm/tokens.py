"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledger_risk.llm.batches import broadcast, split_into_chunks
from ledger_risk.llm.text_arrays import (
    build_byte_class,
    split_bytes_at,
    byte_class_mask,
    concat_bytes,
    lengths_to_offsets,
)

TOKEN_DTYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_ENCODE_BATCH_BYTES = 4 << 20

# Size limit for the text in a worker's token cache, and the number of chunks per tokenizer call.
_MEMORY_BYTES = 24 << 20
_CHUNKS_PER_CALL = 2000

_SPACE = build_byte_class(rb"[ \n]")
_VISIBLE = build_byte_class(rb"[!-~]")
_STOP = build_byte_class(rb"[.,;:!?]")
_LETTER = build_byte_class(rb"[A-Za-z]")

# Lead bytes of the two-byte UTF-8 ranges that contain no whitespace characters.
_NON_SPACE_LEAD_BYTES = build_byte_class(rb"[\xC3-\xDF]")


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for a plain byte-level BPE, whose tokens never cross `_find_chunk_boundaries`."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(" \n.,;:!?")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


def _find_chunk_boundaries(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the texts can be split without changing their tokens.

    Boundaries fall between texts, between a visible character and whitespace, and between a
    letter and punctuation.
    """
    is_space = byte_class_mask(data, _SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & byte_class_mask(data, _VISIBLE)[:-1]
    is_boundary[2:-1] |= (
        is_space[2:] & byte_class_mask(data, _NON_SPACE_LEAD_BYTES)[:-2]
    )
    is_boundary[1:-1] |= (
        byte_class_mask(data, _STOP)[1:] & byte_class_mask(data, _LETTER)[:-1]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class TokenEncoder:
    """Encodes text with a `tokenizers` JSON definition, without adding special tokens.

    A byte-level BPE encodes each word independently, so each worker caches token ids by word and
    calls the tokenizer only on cache misses. This produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        self._chunks = pa.array([], pa.large_binary())
        self._chunk_ids = pa.array([], pa.large_list(pa.uint32()))

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words = chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, np.array(encoding.ids, TOKEN_DTYPE)
        )

    def _ids_of(self, unique_chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes > _MEMORY_BYTES:
            # Evict the newer half: the cache is in insertion order, so frequent chunks come first.
            half = len(self._chunks) // 2
            self._chunks, self._chunk_ids = self._chunks[:half], self._chunk_ids[:half]
        matches = pc.index_in(self._chunks, unique_chunks)
        indices = np.full(len(unique_chunks), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = unique_chunks.filter(indices < 0)
        indices[indices < 0] = len(self._chunks) + np.arange(len(cache_misses))
        encoded = [
            self._encode_chunks(cache_misses[start : start + _CHUNKS_PER_CALL])
            for start in range(0, len(cache_misses), _CHUNKS_PER_CALL)
        ]
        self._chunks = pa.concat_arrays([self._chunks, cache_misses])
        self._chunk_ids = pa.concat_arrays([self._chunk_ids, *encoded])
        return self._chunk_ids.take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating nulls as empty."""
        if not self._by_words:
            strings = texts.fill_null("").to_pylist()
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in strings
            ]
            id_lists = pa.array(ids, pa.large_list(pa.uint32()))
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        data, offsets = concat_bytes(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = split_bytes_at(data, boundaries).dictionary_encode()
        id_lists = self._ids_of(chunks.dictionary).take(chunks.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    lengths = np.minimum(ends, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": split_bytes_at(
                ids, lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize
            ).cast(pa.binary()),
        }
    )


def tokenize_and_split(
    docs: DataFrame, max_length: int, eos_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split only those longer than `max_length`.

    Every piece of a document except the first has exactly `max_length` tokens. A null or empty
    text produces one piece containing only `eos_id`. Rows are encoded independently, so duplicate
    rows produce duplicate pieces and a null `doc_id` stays null. Other columns are ignored, and
    empty input produces an empty result.

    Args:
        docs: The documents to tokenize.
        max_length: The maximum number of tokens per piece.
        eos_id: The end-of-sequence token id appended to each document.
        tokenizer_file: Path to a `tokenizers` file on the driver. Defaults to the byte-level BPE
            in the directory given by the `TOKENIZER_DIR` environment variable.

    Returns:
        `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length`, and
        `ids` as little-endian unsigned 32-bit integers.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    )
    # Workers reuse broadcast values across tasks, so the encoder's token cache is reused too.
    encoder = broadcast(
        docs.sparkSession, TokenEncoder(path.read_text(encoding="utf-8"))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_into_chunks(batch["text"], _ENCODE_BATCH_BYTES):
                ids, offsets = encoder.value.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(
                    ids.astype(TOKEN_DTYPE, copy=False), offsets[1:], eos_id
                )
                yield _pieces(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )
                # Arrow's memory pool would otherwise retain every old copy of the token cache.
                pa.default_memory_pool().release_unused()

    texts = docs.selectExpr("doc_id", "string(text) AS text")
    schema = (
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return texts.mapInArrow(tokenize_partition, schema)
