"""Detect licence texts and notices in documents using patience alignment against templates."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledger_risk.llm.batches import apply_to_text
from ledger_risk.llm.license_templates import TEMPLATES, LicenseTemplate
from ledger_risk.llm.patience import align
from ledger_risk.llm.text_arrays import ALPHANUMERIC, Words

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "category": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)

# Maximum gap in a notice (e.g. an inserted name or address), as a fraction of the template length.
_GAP_PENALTY = 0.25


class _Match(NamedTuple):
    template: LicenseTemplate
    aligned: int
    coverage: float
    first: int
    last: int


@dataclass(frozen=True)
class _Wording:
    """A tokenized template: its `words`, required `key_words` and bigram counts (`pairs`)."""

    template: LicenseTemplate
    words: list[bytes]
    key_words: frozenset[bytes]
    pairs: Counter

    @classmethod
    def of(cls, template: LicenseTemplate) -> "_Wording":
        tokenized = Words.of(
            pa.array([template.text, template.key_words]), ALPHANUMERIC
        )
        words = tokenized.of_text(0)
        keywords = frozenset(tokenized.of_text(1))
        if len(words) < 2 or not keywords or not keywords.issubset(words):
            raise ValueError(
                f"{template.license} needs two words, and key words from among them"
            )
        return cls(template, words, keywords, Counter(pairwise(words)))

    def _passages(self, words: list[bytes]) -> list[range]:
        """Return the word ranges with a high density of the template's bigrams.

        Aligning a whole long text is unreliable: few words are unique, and unrelated matches would
        inflate coverage. A range also ends where the template restarts, so each copy of a notice
        is aligned separately.
        """
        max_gap = 1 + int(len(self.words) * _GAP_PENALTY)
        passages, seen = [], Counter()
        for position, bigram in enumerate(pairwise(words)):
            if bigram not in self.pairs:
                continue
            is_restart = seen[bigram] >= self.pairs[bigram] and 2 * len(seen) > len(
                self.pairs
            )
            if passages and position - passages[-1].stop <= max_gap and not is_restart:
                passages[-1] = range(passages[-1].start, position + 2)
            else:
                passages.append(range(position, position + 2))
                seen.clear()
            seen[bigram] += 1
        return passages

    def matches(self, words: list[bytes], min_coverage: float) -> Iterator[_Match]:
        """Yield a match for each passage that reaches `min_coverage` and aligns every keyword."""
        for passage in self._passages(words):
            if len(passage) / len(self.words) < min_coverage:
                continue
            alignment = align(words[passage.start : passage.stop], self.words)
            coverage = len(alignment) / len(self.words)
            if coverage >= min_coverage and self.key_words <= {
                self.words[i] for _, i in alignment
            }:
                first = passage[alignment[0][0]]
                last = passage[alignment[-1][0]]
                yield _Match(self.template, len(alignment), coverage, first, last)


def _resolve_overlaps(matches: list[_Match], word_count: int) -> list[_Match]:
    """Greedily select non-overlapping matches, ranked by aligned word count times coverage."""
    covered, selected = np.zeros(word_count, bool), []
    for match in sorted(
        matches, key=lambda m: (-m.aligned * m.coverage, m.last - m.first)
    ):
        if not covered[match.first : match.last + 1].any():
            covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def _scan(wordings: list[_Wording], min_coverage: float, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, ALPHANUMERIC)
    keywords = list({word for wording in wordings for word in wording.key_words})
    positions = pc.indices_nonzero(
        pc.is_in(words.values, pa.array(keywords, words.values.type))
    )
    keywords_by_row = defaultdict(set)
    rows = words.texts_at(positions.to_numpy().astype(np.int64)).tolist()
    for row, word in zip(rows, words.values.take(positions).to_pylist()):
        keywords_by_row[row].add(word)
    results = [[] for _ in range(len(texts))]
    for row, row_keywords in keywords_by_row.items():
        if candidates := [
            wording for wording in wordings if wording.key_words <= row_keywords
        ]:
            tokens = words.of_text(row)
            matches = [
                match
                for wording in candidates
                for match in wording.matches(tokens, min_coverage)
            ]
            starts, ends = words.character_spans(row, texts[row].as_py())
            results[row] = [
                (
                    template.license,
                    template.category,
                    coverage,
                    starts[first],
                    ends[last],
                )
                for template, _, coverage, first, last in _resolve_overlaps(
                    matches, len(tokens)
                )
            ]
    return pa.array(results, _MATCHES_TYPE)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a `licenses` column listing the passages that match a template, in text order.

    Each match has the template's `license` and `category`, its `coverage` (the fraction of template
    words aligned), and `start` and `end` offsets in code points. When matches overlap, the highest
    scoring one is kept; ties go to the shorter match, then to the earlier template.

    Each row's full text is scanned independently, so ids and duplicates do not affect the result.
    Null or empty text has no matches, and an empty input returns an empty result.
    """
    scan = partial(
        _scan, [_Wording.of(template) for template in templates], min_coverage
    )
    return docs.withColumn("licenses", apply_to_text(scan, _MATCHES_TYPE))
