"""Tests for patience diff alignment and license detection in synthetic documents."""

from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from ledger_risk.llm.license_templates import TEMPLATES
from ledger_risk.llm.licenses import find_licenses
from ledger_risk.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import make_documents_df, preserves_extra_columns, random_text

MIT = next(
    template.text for template in TEMPLATES if "sublicense" in template.text
).strip()


def collect_licenses(spark, texts):
    result_df = find_licenses(make_documents_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    return [row.licenses for row in result_df.select("licenses").collect()]


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert actual == sorted(actual) == [value for value in values if value in actual]
    assert all(
        list(candidate) != sorted(candidate)
        for candidate in combinations(values, len(actual) + 1)
    )


@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_align_matches_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )
    assert len(align(text, text)) == len(text)


def test_align_finds_anchors_within_gaps():
    assert align("-a-X-a-", "aXa") == [(1, 0), (3, 1), (5, 2)]
    assert align("DABC", "ABCD") == [(1, 0), (2, 1), (3, 2)]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{random_text(1, 30)}\n{template.text}\n{random_text(2, 30)}"
        for template in TEMPLATES
    ]
    actual = [
        [(n.license, n.coverage) for n in notices]
        for notices in collect_licenses(spark, texts)
    ]
    assert actual == [[(template.license, 1)] for template in TEMPLATES]


def test_detects_reworded_and_repeated_notices_without_false_positives(spark):
    reworded = (
        MIT.replace("this software", "the Example toolkit")
        .replace("\n", "\n *")
        .upper()
    )
    cases = {
        reworded: ["MIT"],
        f"{MIT}\n{MIT}": ["MIT", "MIT"],
        "Released under the MIT License. Released under the MIT License.": [
            "MIT",
            "MIT",
        ],
        "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.": [
            *("CC-BY-NC-4.0", "Apache-2.0")
        ],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "Released under the Example License, mit Absicht.": [],
        f"under the {random_text(3, 40)} mit {random_text(4, 40)} license": [],
        MIT[: len(MIT) * 2 // 3]: [],
        "": [],
        None: [],
    }
    actual = collect_licenses(spark, cases)
    assert [[notice.license for notice in notices] for notices in actual] == list(
        cases.values()
    )
    assert 0.95 < actual[0][0].coverage < 1


def test_locates_notice_at_end_of_long_text(spark):
    text = f"{random_text(1, 300_000, 'aé漢')}. All  Rights Reserved!"
    result_df = find_licenses(make_documents_df(spark, [(None, text)] * 2))
    notices = [
        notice
        for row in result_df.select("licenses").collect()
        for notice in row.licenses
    ]
    assert [text[n.start : n.end] for n in notices] == ["All  Rights Reserved"] * 2
    assert preserves_extra_columns(result_df)
