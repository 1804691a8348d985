"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the positions of matching words in `text` and `template`, increasing in both.

    Words that occur exactly once on each side are candidate anchors, and their longest increasing
    subsequence is kept. Each gap between anchors is aligned recursively, since more words become
    unique within it. In a gap without anchors, the common prefix and suffix are matched.
    """
    matches = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (text_left, template_left), (text_right, template_right) = left, right = (
            gaps.pop()
        )
        template_positions = _unique_word_positions(
            template, template_left + 1, template_right
        )
        text_positions = _unique_word_positions(text, text_left + 1, text_right)
        common = [
            (pos, template_positions[word])
            for word, pos in text_positions.items()
            if word in template_positions
        ]
        if anchors := longest_increasing_subsequence(common):
            matches += anchors
            gaps += [
                (start, end)
                for start, end in pairwise([left, *anchors, right])
                if end[0] - start[0] > 1 and end[1] - start[1] > 1
            ]
            continue
        remaining = min(text_right - text_left, template_right - template_left) - 1
        for (text_pos, template_pos), step in ((left, 1), (right, -1)):
            while remaining and text[text_pos + step] == template[template_pos + step]:
                text_pos = text_pos + step
                template_pos = template_pos + step
                remaining = remaining - 1
                matches.append((text_pos, template_pos))
    return sorted(matches)
