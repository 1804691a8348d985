"""Tests for shingle sets and shared postings against pure-Python reference results."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledger_risk.llm.postings import KEY_DTYPE, find_shared_postings
from ledger_risk.llm.shingles import character_shingles, word_shingles
from tests.builders import make_df, collect_sorted_rows
from tests.test_recovery import collect_with_shuffle_loss


@pytest.mark.parametrize(
    ("shingles", "glue"), [(character_shingles, ""), (word_shingles, " ")]
)
@given(
    st.lists(st.text("\x00ab\U0010ffff", min_size=1), min_size=1), st.integers(1, 30)
)
def test_shingle_set_sizes_and_distances_are_exact(shingles, glue, texts, width):
    expected_sets = [
        {text[n : n + width] for n in range(max(len(text) - width + 1, 1))}
        for text in texts
    ]
    actual_sets = shingles(width, pa.array([glue.join(text) for text in texts]))
    for (left, expected_left), (right, expected_right) in product(
        zip(actual_sets, expected_sets), repeat=2
    ):
        distance = len(expected_left ^ expected_right)
        assert left.size == len(expected_left)
        assert left.is_within(distance, right) and not left.is_within(
            distance - 1, right
        )
        assert len(left.hashes_beyond(right)) == len(expected_left - expected_right)


@pytest.mark.usefixtures("many_slices")
def test_shared_postings_are_exact_with_skewed_partitions_and_shuffle_loss(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("ledger_risk.llm.postings._POSTINGS_PER_PART", 10)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(1)
    keys_by_item = {item: rng.sample(range(1, 2_000), item % 6) for item in range(600)}
    keys_by_item |= {item: [*keys_by_item[item], -1] for item in range(0, 600, 4)}
    rows = [
        (item, np.array(keys, KEY_DTYPE).tobytes())
        for item, keys in keys_by_item.items()
    ]
    result_df = find_shared_postings(
        make_df(spark, [*rows, (600, None)], "item bigint, keys binary"), 150
    )
    key_counts = Counter(key for keys in keys_by_item.values() for key in keys)
    expected = [
        (key, item)
        for item, keys in keys_by_item.items()
        for key in keys
        if key_counts[key] > 1
    ]
    assert (
        collect_sorted_rows(result_df)
        == collect_with_shuffle_loss(result_df)
        == sorted(expected)
    )
