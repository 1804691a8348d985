"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledger_risk.llm import near_dedup
from ledger_risk.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    estimate_similarities,
    find_near_duplicate_groups,
)
from ledger_risk.llm.union_find import union_find
from ledger_risk.sources.scratch import Workspace
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    preserves_extra_columns,
    connected_components,
    random_text,
    random_words,
    jaccard_components,
)

HASH_SETS = st.sets(st.integers(-40, 40), min_size=1)


def word_shingles(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def make_near_duplicate_texts():
    """Build duplicates, near-threshold variants, a transitive chain, boilerplate and edge cases."""
    base_text = random_text(1, 150)
    boilerplate = random_text(2, 120)
    long_text = random_text(3, 30_000)
    chain_text = random_text(4, 400)
    boundary_words = random_words(5, 22)
    texts = [base_text] * 40 + [
        replace_random_words(base_text, n, n % 7) for n in range(150)
    ]
    texts += [
        replace_random_words(replace_random_words(base_text, "twice", 5), n, n % 3)
        for n in range(10)
    ]
    texts += [
        " ".join(chain_text.split()[start : start + 200]) for start in range(0, 200, 10)
    ]
    texts += [f"{boilerplate} {random_text(('own', n), n)}" for n in range(1, 60)]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 700),
        replace_random_words(long_text, 2, 1_000),
    ]
    texts += [" ".join(boundary_words[:count]) for count in (22, 19)] + [
        " ".join(boundary_words[4:])
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "one two",
        "ONE\x0btwo",
        "É",
        "é",
        "a\xa0b",
    ]
    texts += [random_text(("clean", n), 80) for n in range(30)]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "rule",
    [NearDedupConfig(3, 0.85, block_bytes=12_000), NearDedupConfig(sketch_size=32)],
    ids=["many blocks", "small sketches"],
)
def test_groups_match_brute_force(spark, rule):
    texts = make_near_duplicate_texts()
    shingle_sets = {
        doc_id: word_shingles(text, rule.shingle_words)
        for doc_id, text in enumerate(texts)
    }
    group_ids = jaccard_components(shingle_sets, str(rule.similarity))
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), rule
    )
    assert collect_sorted_rows(result_df) == [
        (n, len(shingle_sets[n]), group_id, n == group_id)
        for n, group_id in group_ids.items()
    ]


def test_pages_sharing_a_template_are_not_compared_across_blocks(spark):
    template = random_text(1, 90)
    config = NearDedupConfig(3, 0.85, block_bytes=10_000)
    texts = [f"{template} {random_text(('own', n), 10)}" for n in range(600)]
    comparison_count = spark.sparkContext.accumulator(0)

    def estimate_and_count(sketch, candidates, sketch_size):
        comparison_count.add(len(candidates))
        return estimate_similarities(sketch, candidates, sketch_size)

    with patch.object(near_dedup, "estimate_similarities", estimate_and_count):
        result_df = find_near_duplicate_groups(
            make_documents_df(spark, enumerate(texts)), config
        )
    assert result_df.filter("kept").count() == len(texts)
    assert 0 < comparison_count.value < 30 * len(texts)


def test_keeps_exactly_one_row_per_group(spark):
    text_a = random_text(1, 90)
    text_b = random_text(2, 90)
    text_c = random_text(3, 90)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, replace_random_words(text_a, 1, 1)),
        (None, text_a),
        (5, text_b),
        (6, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (8, None), (9, None), (10, ""), (10, "")]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert set(collect_sorted_rows(deduped_df, "doc_id", "text")) == {
        *((5, text_a), (5, text_b), (None, text_c), (8, None), (9, None), (10, ""))
    }
    assert (
        deduped_df.count() == 6
        and deduped_df.columns == docs_df.columns
        and preserves_extra_columns(deduped_df)
    )


@given(HASH_SETS, st.lists(HASH_SETS))
def test_similarity_estimate_uses_bottom_k_of_union(hashes, candidates):
    def make_sketch(values):
        return np.array(sorted(values)[:8], "<i8").tobytes()

    def estimate_jaccard(candidate):
        bottom_k = sorted(hashes | candidate)[:8]
        return len(hashes & candidate & set(bottom_k)) / len(bottom_k)

    actual = estimate_similarities(
        make_sketch(hashes),
        [make_sketch(candidate) for candidate in [hashes, *candidates]],
        8,
    )
    assert actual.tolist() == [
        estimate_jaccard(candidate) for candidate in [hashes, *candidates]
    ]


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        NearDedupConfig(similarity=0).least_estimate()


def test_union_find_merges_stars_and_chains_across_tasks(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1_000, 2_000), 150)
    edges = [(n, n + 1) for n in range(300)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(5_000, leaf) for leaf in range(4_800, 5_200)] + [(-(2**63), 2**63 - 1)]
    edges += [
        (rng.randrange(7_000, 7_200), rng.randrange(7_000, 7_200)) for _ in range(120)
    ]
    with Workspace(spark) as workspace:
        actual = collect_sorted_rows(
            union_find(make_df(spark, edges, "a bigint, b bigint"), workspace, 100)
        )
    assert actual == sorted(
        connected_components({n for edge in edges for n in edge}, edges).items()
    )
