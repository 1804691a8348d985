"""Tests for benchmark decontamination against a brute-force n-gram comparison."""

import random
import re
from unittest.mock import patch

import numpy as np
import pytest

from ledger_risk.llm import decontamination
from ledger_risk.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import make_documents_df, preserves_extra_columns, random_text

BENCHMARK_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_overlap(text, items, ngram_size):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        width = min(ngram_size, len(item))
        ngrams = [item[start : start + width] for start in range(len(item) - width + 1)]
        for start in range(len(words) if item else 0):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def random_texts(seed, count, max_fragments):
    rng = random.Random(seed)
    fragments = [
        word + sep
        for word in ("a", "A", "b", "é", "É", "7", "c_")
        for sep in (" ", ", ", "")
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def assert_equals_brute_force(spark, **options):
    items = [
        *enumerate(random_texts(1, 14, 14)),
        (3, "b b 7 7"),
        (None, "7 b é a"),
        (20, None),
    ]
    texts = [*random_texts(2, 150, 60), None, "", "..."]
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_df(spark, items * 2, BENCHMARK_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df, window=4, **options)
    expected = [
        (n, *brute_force_overlap(text, items, 4)) for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == expected
    assert preserves_extra_columns(result_df)


@pytest.mark.parametrize("broadcast_bytes", [100, 10**6])
def test_matches_brute_force_regardless_of_broadcast_size(spark, broadcast_bytes):
    assert_equals_brute_force(spark, broadcast_bytes=broadcast_bytes)


def test_hash_collisions_cause_no_false_positives(spark):
    def colliding_hashes(values, width):
        return values[: max(len(values) - width + 1, 0)] & np.uint64(1)

    with patch.object(decontamination, "window_hashes", colliding_hashes):
        assert_equals_brute_force(spark)


def test_removes_contaminated_spans_or_documents(spark):
    item = random_text(1, 14)
    filler = random_text(2, 300_000, "äbc😀")
    nine_words = " ".join(item.split()[:9])
    rows = [
        (1, f"{filler} {item.upper()}! End"),
        (2, nine_words),
        (None, None),
        *[(3, item)] * 2,
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_df(spark, [(1, item)], BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (
        collect_sorted_rows(clean_df, "doc_id") == [(None,), (2,)]
        and clean_df.columns == docs_df.columns
    )
    cleaned_rows = collect_sorted_rows(
        remove_contaminated_spans(docs_df, benchmark_df), "doc_id", "text"
    )
    assert cleaned_rows == [
        (None, None),
        (1, f"{filler} ! End"),
        (2, nine_words),
        (3, ""),
        (3, ""),
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
