"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import random
import re

from ledger_risk.llm.pii import BASE_KINDS, find_pii, redact_pii
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_documents_df, preserves_extra_columns

CARD = "4111 1111 1111 1111"
SHORT_CARD = "378282246310005"
ACCOUNT = "GB82 WEST 1234 5698 7654 32"


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            16 <= len(luhn_terms) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts):
    result_df = find_pii(make_documents_df(spark, enumerate(texts))).orderBy("doc_id")
    return [row.spans for row in result_df.select("spans").collect()]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"..  -+@@()_é😀\n",
        "a",
        "b.c",
        "0",
        "25",
        "0255",
        "256",
        "1.2.3",
        "x@y.z",
        "+1",
        CARD,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5_000)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        f"{CARD} {CARD}",
        f"sample order {CARD}",
    ]
    actual = [
        [s[:3] for s in spans if s.kind in BASE_KINDS]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == set(BASE_KINDS)


def test_additional_spans_depend_on_checksums_and_context(spark):
    cases = {
        f"pay to {ACCOUNT} now": [("iban", ACCOUNT, 0.8)],
        "IBAN BE68 5390 0754 7034 EUR": [("iban", "BE68 5390 0754 7034", 1.0)],
        f"IBAN {ACCOUNT.replace('82', '83')}": [],
        f"Amex {SHORT_CARD}": [("other_card", SHORT_CARD, 0.75)],
        f"{SHORT_CARD} alone, and far from it and from any other such number": [],
        f"Amex {SHORT_CARD[:-1]}6": [],
        f"card {CARD}": [("card", CARD, 1.0)],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.65)],
        "SSN 666-45-6789": [],
        "sample SSN 123-45-6789": [],
        "call (212) 555-0100": [("local_phone", "(212) 555-0100", 0.65)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
    }
    actual = [
        [(span.kind, text[span.start : span.end], span.score) for span in spans]
        for text, spans in zip(cases, collect_spans(spark, cases))
    ]
    assert actual == list(cases.values())


def test_scans_long_repetitive_input_in_linear_time(spark):
    prefixes = ["a" * 2_000_000, "1" * 1_000_000, "a@" * 300_000, "+1(" * 300_000]
    *actual, zero_padded_spans = collect_spans(
        spark, [*(f"{prefix},x@y.z,1.2" for prefix in prefixes), "0" * 9_000 + ".1.1.1"]
    )
    assert [[span.start for span in spans] for spans in actual] == [
        [len(prefix) + 1] for prefix in prefixes
    ]
    assert [span.kind for span in zero_padded_spans] == ["ip"]


def test_redaction_merges_overlaps_and_preserves_edge_case_rows(spark):
    rows = [(None, None), (1, ""), *[(2, "é 1.2.3.4@mail.example, +49 30 123456.")] * 2]
    result_df = redact_pii(make_documents_df(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        *rows[:2],
        *[(2, "é <EMAIL>, <PHONE>.")] * 2,
    ]
    assert preserves_extra_columns(result_df)
