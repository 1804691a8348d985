"""Detect and redact PII in text using regex patterns, validators and context-based scoring."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ledger_risk.llm.batches import apply_to_text

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)

# The context window around a span, in characters, and the score adjustments for context words.
_BEFORE, _AFTER = 48, 24
_CUE_BONUS, _DOUBT_PENALTY = 0.35, 0.2

# Words suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order sample serial sku tracking version".split()
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has a plausible length and valid mod-97 check digits."""
    compact = account.replace(" ", "")
    rotated = compact[4:] + compact[:4]
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in rotated)) % 97 == 1
    )


def _is_card_number(fewest: int, value: str) -> bool:
    digits = _extract_digits(value)
    return fewest <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class PiiRecognizer:
    """Detection rules for one kind of PII.

    Attributes:
        kind: The label assigned to detected spans.
        pattern: The regex for candidate spans, matched leftmost first and without overlap.
        hint: A cheap prefilter regex that must match every text that `pattern` matches.
        is_valid: Validates a candidate match.
        score: The base score of a validated span, before context adjustments.
        cues: Space-separated context words that raise the score when found nearby.
        may_shorten: Whether an invalid candidate is retried without its last group of characters.
    """

    kind: str
    pattern: str
    hint: str
    is_valid: Callable[[str], bool]
    score: float
    cues: str
    may_shorten: bool = False


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = "call fax handy mobile móvil phone portable tel telefon telephone teléfono téléphone"

# The lookbehinds in the first two patterns do not affect the matches. They only stop the search
# from restarting at each character of a long run, which would take quadratic time.
BASE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        "@",
        lambda _: True,
        0.9,
        "contact correo courriel email kontakt mail",
    ),
    PiiRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        _is_ip_address,
        0.7,
        "address client host ip server",
    ),
    PiiRecognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        "(?:[0-9][ -]?){16}",
        partial(_is_card_number, 16),
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
)

# These only add spans that overlap no earlier one. All but IBAN need a context word to reach 0.5.
EXTRA_RECOGNIZERS = (
    PiiRecognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "[A-Z]{2}[0-9]{2}",
        passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto",
        may_shorten=True,
    ),
    PiiRecognizer(
        "other_card",
        r"\b(?:[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:[ -][0-9]{4,6}){2,3})\b",
        "(?:[0-9][ -]?){13}",
        partial(_is_card_number, 13),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    PiiRecognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "[0-9]-[0-9]{2}-[0-9]",
        _is_social_security_number,
        0.3,
        "security social ssn",
    ),
    PiiRecognizer(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        "[0-9]{3}[ .-][0-9]{4}",
        lambda value: _extract_digits(value)[0] > "1",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)

BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)


def _find_valid_matches(
    recognizer: PiiRecognizer, text: str
) -> Iterator[tuple[int, int]]:
    for match in regex.finditer(recognizer.pattern, text):
        value = match[0]
        while (
            recognizer.may_shorten and " " in value and not recognizer.is_valid(value)
        ):
            value = value.rpartition(" ")[0]
        if recognizer.is_valid(value):
            yield match.start(), match.start() + len(value)


def _score_match(recognizer: PiiRecognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - _BEFORE, 0) : start]} {text[end : end + _AFTER]}"
    words = set(re.findall(r"[^\W\d_]+", context.lower()))
    bonus = 0 if words.isdisjoint(recognizer.cues.split()) else _CUE_BONUS
    penalty = 0 if words.isdisjoint(_NEGATIVE_CONTEXT_WORDS) else _DOUBT_PENALTY
    return round(min(recognizer.score + bonus - penalty, 1.0), 2)


def _find_spans(min_score: float, texts: pa.Array) -> list[list[dict]]:
    spans_by_row: list[list[dict]] = [[] for _ in range(len(texts))]
    covered_by_row: dict[int, bytearray] = {}
    for recognizer in (*BASE_RECOGNIZERS, *EXTRA_RECOGNIZERS):
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.hint)
        )
        for row in candidate_rows.to_pylist():
            text = texts[row].as_py()
            covered = covered_by_row.setdefault(row, bytearray(len(text)))
            for start, end in _find_valid_matches(recognizer, text):
                score = _score_match(recognizer, text, start, end)
                is_eligible = score >= min_score and not any(covered[start:end])
                if is_eligible or recognizer.kind in BASE_KINDS:
                    covered[start:end] = b"\x01" * (end - start)
                    span = {
                        "kind": recognizer.kind,
                        "start": start,
                        "end": end,
                        "score": score,
                    }
                    spans_by_row[row].append(span)
    return spans_by_row


def find_pii(docs_df: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add `spans`, an array of `kind`, `start`, `end` and `score`, ordered by recognizer and start.

    Offsets are in code points, and `end` is exclusive. Validated spans of the `BASE_KINDS` are
    always reported, even where two kinds overlap. Other kinds must score at least `min_score`.

    Each row's full text is scanned independently, so ids, ties and duplicates have no effect. Null
    or empty text has no spans, and empty input returns an empty result.
    """

    def find_in_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_find_spans(min_score, texts), _SPANS_TYPE)

    return docs_df.withColumn("spans", apply_to_text(find_in_batch, _SPANS_TYPE))


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def redact_pii(docs_df: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder such as `<EMAIL>`.

    Overlapping spans are merged and labeled with the kind of the first. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts.to_pylist(), _find_spans(min_score, texts))
        return pa.array(
            [text and _redact_spans(text, spans) for text, spans in texts_with_spans],
            pa.string(),
        )

    return docs_df.withColumn("text", apply_to_text(redact_batch, pa.string()))
