"""Tests for tokenization against the reference tokenizer, and for packing invariants and bounds."""

import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledger_risk.llm import tokens
from ledger_risk.llm.packing import assemble_sequences, pack_pieces
from ledger_risk.llm.packing_plan import (
    build_linear_groups,
    solve_configuration_lp,
    plan_layouts,
)
from ledger_risk.llm.tokens import TOKEN_DTYPE, TokenEncoder, tokenize_and_split
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_documents_df, preserves_extra_columns, random_text

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def read_tokenizer_definition(filename="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 20_000)
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r.,!?'é漢😀1\x00\x1c\x85\xa0 ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = TokenEncoder(read_tokenizer_definition(name))
    for count in (0, 1_500, 1_500, 1_500):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=n % 20)) for n in range(count)),
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


def test_sequences_contain_every_token_exactly_once(spark):
    texts = [None, "", *(" the" * n for n in (62, 63, 64, 127)), random_text(0, 20_000)]
    rows = [
        *enumerate(texts + [random_text(n, n % 25) for n in range(200)]),
        (None, "a"),
        (None, "a"),
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -64))):
            piece_ids = np.array(ids[max(end - 64, 0) : end], TOKEN_DTYPE)
            expected[
                doc_id, piece, end - len(piece_ids), len(piece_ids), piece_ids.tobytes()
            ] += 1

    packed_df = pack_pieces(
        tokenize_and_split(make_documents_df(spark, rows), 64, 2), 64
    )
    assert (
        Counter(
            collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids")
        )
        == expected
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert list(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64 * TOKEN_DTYPE.itemsize
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][offset * TOKEN_DTYPE.itemsize :].startswith(ids)


@pytest.mark.usefixtures("many_slices")
def test_offsets_are_contiguous_with_skewed_lengths(spark):
    rng = random.Random(2)
    rows = [(n, 0, 30 if n % 2 else rng.randint(1, 100)) for n in range(3_000)]
    packed_df = pack_pieces(make_documents_df(spark, rows, PIECE_SCHEMA), 100)
    sequences = {}
    for sequence_id, *span in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences.setdefault(sequence_id, []).append(span)
    for offsets, lengths in (zip(*spans) for spans in sequences.values()):
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 100
    assert sum(map(len, sequences.values())) == len(rows) and preserves_extra_columns(
        packed_df
    )
    sizes, demands = np.unique([length for *_, length in rows], return_counts=True)
    assert len(sequences) < 1.02 * solve_configuration_lp(sizes, demands, 100)[1].sum()


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        pack_pieces(make_documents_df(spark, [(1, 0, length)], PIECE_SCHEMA), 100)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 10**12)), st.integers(1, 40))
def test_plan_packs_every_piece_exactly_once(counts, num_groups):
    packed_counts = Counter()
    for layout in plan_layouts(counts, 60, num_groups, 0.2):
        assert layout.copies > 0
        assert (
            0
            <= layout.room
            == 60 - sum(length * count for length, count in layout.runs)
            < 60
        )
        for length, count in layout.runs:
            packed_counts[length] += count * layout.copies
    assert packed_counts == counts


def test_linear_groups_have_equal_cardinality_and_round_up():
    groups = build_linear_groups({9: 1, 8: 3, 6: 1, 5: 4}, 3)
    assert {size: list(length_counts) for size, length_counts in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 1), (6, 1), (5, 1)],
        5: [(5, 3)],
    }


def test_configuration_lp_is_optimal_where_greedy_packing_is_not():
    # Best-fit decreasing needs 11,000 sequences, packed as 510 + 270, 3 x 260 and 4 x 230.
    counts = {230: 12_000, 260: 6_000, 270: 6_000, 510: 6_000}
    sizes, demands = map(np.array, zip(*counts.items()))
    configurations, multiplicities = solve_configuration_lp(sizes, demands, 1_000)
    assert multiplicities @ configurations == pytest.approx(demands)
    assert sum(layout.copies for layout in plan_layouts(counts, 1_000, 5, 0.2)) == 9_000
