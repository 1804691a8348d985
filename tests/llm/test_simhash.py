"""Tests for SimHash against a reference implementation, and pair search against brute force."""

import random
from itertools import combinations, zip_longest

import pytest
import regex
import xxhash

from ledger_risk.llm.simhash import (
    compute_fingerprints,
    find_near_pairs,
    with_near_counts,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import make_documents_df, replace_random_words, random_text

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    bit_weights = [0] * 64
    for bigram in zip_longest(words, words[1:], fillvalue=""):
        # Spark seeds each value's hash with the previous value's hash, starting from 42.
        bigram_hash = 42
        for word in filter(None, bigram):
            bigram_hash = xxhash.xxh64_intdigest(word.encode(), bigram_hash)
        for bit in range(64):
            bit_weights[bit] += len("".join(bigram)) * (
                1 if bigram_hash >> bit & 1 else -1
            )
    return signed(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        "?!",
        "Word",
        "ab ab ab",
        "Été, ÉTÉ 漢字 42",
        random_text(1, 200),
        random_text(2, 9_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id")]
    actual = collect_sorted_rows(
        compute_fingerprints(make_documents_df(spark, rows + rows[:5]))
    )
    assert len(actual) == len(rows)
    assert set(actual) == {
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    }


def test_hamming_distance_grows_with_fraction_of_changed_words(spark):
    original = random_text(1, 100_000)
    texts = [
        replace_random_words(original, 1, num_changes)
        for num_changes in (0, 100, 20_000, 100_000)
    ]
    baseline, *variants = [
        fingerprint
        for _, fingerprint in collect_sorted_rows(
            compute_fingerprints(make_documents_df(spark, enumerate(texts)))
        )
    ]
    minor_edit_distance, major_edit_distance, unrelated_distance = (
        distance(baseline, variant) for variant in variants
    )
    assert (
        minor_edit_distance <= 3 < major_edit_distance < unrelated_distance
        and unrelated_distance > 20
    )


def make_clustered_fingerprints():
    """Build fingerprints with duplicates, a multi-chunk hot bucket, small clusters and singletons."""
    rng = random.Random(1)

    def flip_random_bits(value, bit_width, max_flips):
        bits = rng.sample(range(bit_width), rng.randint(0, max_flips))
        return value ^ sum(1 << bit for bit in bits)

    centres = [rng.getrandbits(64) for _ in range(60)]
    values = (
        [centres[0]] * 50
        + [flip_random_bits(centres[0], 20, 7) for _ in range(600)]
        + centres
    )
    values += [
        flip_random_bits(centre, 64, 4) for centre in centres[:30] for _ in range(6)
    ]
    return list(enumerate(map(signed, values)))


@pytest.mark.parametrize(("radius", "key_blocks"), [(3, 3), (5, 1)])
def test_find_near_pairs_returns_each_pair_once(spark, radius, key_blocks):
    fingerprints = make_clustered_fingerprints()
    pairs = combinations(sorted({value for _, value in fingerprints}), 2)
    expected = [(*pair, distance(*pair)) for pair in pairs if distance(*pair) <= radius]
    result_df = find_near_pairs(
        make_df(spark, [*fingerprints, (None, None)], FINGERPRINT_SCHEMA),
        radius,
        key_blocks,
    )
    assert (
        collect_sorted_rows(result_df, "fingerprint", "other_fingerprint", "distance")
        == expected
    )


def test_near_counts_include_exact_and_near_duplicates(spark):
    fingerprints = make_clustered_fingerprints()
    near_ids_by_doc = {
        n: [m for m, right in fingerprints if distance(left, right) <= 3]
        for n, left in fingerprints
    }
    result_df = with_near_counts(
        make_df(spark, [*fingerprints, (None, None)], FINGERPRINT_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_near", "first_near_id") == [
        (None, None, None),
        *((doc_id, len(ids) - 1, ids[0]) for doc_id, ids in near_ids_by_doc.items()),
    ]
