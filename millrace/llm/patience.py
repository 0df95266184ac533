"""Alignment of two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(template: Sequence[Hashable], text: Sequence[Hashable]) -> list[Pair]:
    """Return increasing index pairs of words that occur exactly once in each sequence.

    Falls back to the first template word that appears in the text.
    """
    template_counts = Counter(template)
    text_counts = Counter(text)
    first_index = {word: j for j, word in reversed(list(enumerate(text)))}
    matches = [
        (i, first_index[word]) for i, word in enumerate(template) if word in first_index
    ]
    unique_matches = [
        (i, j)
        for i, j in matches
        if template_counts[template[i]] == text_counts[text[j]] == 1
    ]
    return longest_increasing_subsequence(unique_matches) or matches[:1]


def align(template: Sequence[Hashable], text: Sequence[Hashable]) -> list[Pair]:
    """Return the (template, text) index pairs of matching words, increasing in both sequences.

    Words that are unique in both sequences anchor the alignment, and each anchor is extended over adjacent matches.
    The gaps between anchors are aligned in the same way, since more words become unique within a gap.
    """
    pairs: list[Pair] = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        low, high, start, end = gaps.pop()
        while 0 < low < high and start < end and template[low] == text[start]:
            pairs.append((low, start))
            low, start = low + 1, start + 1
        while (
            low < high < len(template)
            and start < end
            and template[high - 1] == text[end - 1]
        ):
            high, end = high - 1, end - 1
            pairs.append((high, end))
        if (
            low < high
            and start < end
            and (local_anchors := _find_anchors(template[low:high], text[start:end]))
        ):
            anchors = [(low + i, start + j) for i, j in local_anchors]
            pairs += anchors
            bounds = [(low - 1, start - 1), *anchors, (high, end)]
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in zip(bounds, bounds[1:])
            ]
    return sorted(pairs)
