"""Tests for line deduplication against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledger_risk.llm.line_dedup import LineDedupConfig, drop_duplicate_lines
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    preserves_extra_columns,
    random_text,
    jaccard_components,
)


def char_shingles(line):
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def test_keeps_first_line_of_each_component(spark):
    rng = random.Random(1)
    footer = random_text(1, 30)
    long_line = random_text(2, 20_000)
    unicode_text = random_text(3, 60, "äöüßé漢字かな😀")
    lines = [footer] * 150 + [
        replace_random_words(footer, n, n % 5) for n in range(150)
    ]
    lines += [unicode_text[start : start + 150] for start in range(0, 200, 8)]
    lines += [
        long_line,
        replace_random_words(long_line, 1, 100),
        "ok",
        "ok",
        "OK",
        "abcde",
        "aaaaa",
        "a" * 9,
    ]
    lines += ["", "", " \t", " \t", "\r"] + [
        random_text(("clean", n), 12) for n in range(100)
    ]
    rng.shuffle(lines)
    lines_by_doc = {doc_id: lines[doc_id::90] for doc_id in range(90)}
    shingle_sets = {
        (doc_id, line_number): char_shingles(line) if line.strip() else set()
        for doc_id, doc_lines in lines_by_doc.items()
        for line_number, line in enumerate(doc_lines)
    }
    canonical_keys = set(jaccard_components(shingle_sets, "0.8").values())
    expected = []
    for doc_id, doc_lines in lines_by_doc.items():
        kept_lines = [
            line
            for line_number, line in enumerate(doc_lines)
            if (doc_id, line_number) in canonical_keys
        ]
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(doc_lines),
                len(doc_lines) - len(kept_lines),
            )
        )

    docs_df = make_documents_df(
        spark,
        [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in lines_by_doc.items()],
    )
    result_df = drop_duplicate_lines(docs_df, LineDedupConfig(block_bytes=4_000))
    assert (
        collect_sorted_rows(result_df, "doc_id", "text", "n_lines", "n_removed")
        == expected
    )


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (None, "shared line"),
        (1, "shared line"),
        (2, "own\nown\n"),
        (2, "own\nown\n"),
    ]
    result_df = drop_duplicate_lines(
        make_documents_df(spark, [*rows, (2, "other"), (3, None), (4, "")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_lines", "n_removed") == [
        (None, "shared line", 1, 0),
        (1, "", 1, 1),
        (2, "other", 1, 0),
        *[(2, "own\n", 3, 1)] * 2,
        (3, None, 0, 0),
        (4, "", 1, 0),
    ]
    assert preserves_extra_columns(result_df)


def test_supports_downstream_filter_on_text_with_many_lines(spark):
    result_df = drop_duplicate_lines(
        make_documents_df(spark, [(1, "twice" + "\n" * 200_000 + "twice")])
    )
    assert collect_sorted_rows(result_df.filter("text != ''"), "text") == [
        ("twice" + "\n" * 199_999,)
    ]


@pytest.mark.parametrize("shingles", [9, 45, 900])
def test_lsh_banding_has_high_recall_at_threshold(shingles):
    shift = shingles // 9
    texts = [random_text(n, shingles) for n in range(1_500)]
    left_lines, right_lines = (
        [text[start : start + shingles + 4] for text in texts] for start in (0, shift)
    )
    left_keys, right_keys = (
        LineDedupConfig().banding().keys(pa.array(lines))
        for lines in (left_lines, right_lines)
    )
    assert LineDedupConfig().recall(0.8) > 0.996
    assert (left_keys == right_keys).any(axis=1).mean() > 0.985
    assert not (left_keys == np.roll(right_keys, 1, axis=0)).any()
