"""Sequence alignment: patience diff for words and longest common subsequence (LCS) for lines."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

Pair = tuple[int, int]

_MATCHES_PER_LINE = 4


def patience_alignment(text: Sequence[int], template: Sequence[int]) -> list[Pair]:
    """Return the index pairs of matching words, increasing in both sequences, using patience diff.

    Words that occur exactly once in each range are anchors, and their longest increasing subsequence is
    matched. The gaps between matches are aligned the same way, since more words are unique within a gap.
    A gap without anchors has its common prefix and suffix matched, and is then searched for anchors again.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        if not text_range or not template_range:
            continue
        template_positions = _unique_word_positions(template, template_range)
        anchors = [
            (i, template_positions[word])
            for word, i in _unique_word_positions(text, text_range).items()
            if word in template_positions
        ]
        matches = _longest_increasing_subsequence(anchors) or _match_prefix_and_suffix(
            text, template, text_range, template_range
        )
        if matches:
            pairs += matches
            boundaries = [
                (text_range.start - 1, template_range.start - 1),
                *matches,
                (text_range.stop, template_range.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def lcs_positions(lines: Sequence[int], other_lines: Sequence[int]) -> list[int]:
    """Return the positions in ``lines`` of a longest common subsequence with ``other_lines``."""
    common_lines = set(lines).intersection(other_lines)
    positions = [i for i, line in enumerate(lines) if line in common_lines]
    left = [lines[i] for i in positions]
    right = [line for line in other_lines if line in common_lines]
    return (
        positions
        if left == right
        else [positions[i] for i in _hirschberg_lcs(left, right)]
    )


def _hirschberg_lcs(left: list[int], right: list[int]) -> list[int]:
    """Return the positions in ``left`` of an LCS, using Hirschberg's linear-space divide and conquer.

    Recursion stops at subproblems with few matches per line, which are solved as the longest increasing
    subsequence of their matches (Hunt and Szymanski, 1977). Each line's matches are listed in descending
    order, so the subsequence includes at most one of them.
    """
    affix_pairs = _match_prefix_and_suffix(
        left, right, range(len(left)), range(len(right))
    )
    prefix_len = next(
        (i for i, pair in enumerate(affix_pairs) if pair != (i, i)), len(affix_pairs)
    )
    suffix_len = len(affix_pairs) - prefix_len
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    right_positions = defaultdict(list)
    for i in reversed(range(len(right))):
        right_positions[right[i]].append(i)
    if sum(len(right_positions[line]) for line in left) <= _MATCHES_PER_LINE * (
        len(left) + len(right)
    ):
        matches = [(i, j) for i, line in enumerate(left) for j in right_positions[line]]
        inner_positions = [i for i, _ in _longest_increasing_subsequence(matches)]
    else:
        mid = len(left) // 2
        forward_lengths = _lcs_lengths(left[:mid], right)
        backward_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])
        split = int(np.argmax(forward_lengths + backward_lengths[::-1]))
        inner_positions = _hirschberg_lcs(left[:mid], right[:split]) + [
            mid + i for i in _hirschberg_lcs(left[mid:], right[split:])
        ]
    return sorted(
        [i for i, _ in affix_pairs] + [prefix_len + i for i in inner_positions]
    )


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    values = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (values == line)), out=lengths[1:]
        )
    return lengths


def _unique_word_positions(words: Sequence[int], index_range: range) -> dict[int, int]:
    positions = {}
    for i in index_range:
        positions[words[i]] = None if words[i] in positions else i
    return {word: i for word, i in positions.items() if i is not None}


def _longest_increasing_subsequence(anchors: list[Pair]) -> list[Pair]:
    """Return the longest subsequence increasing in the second index. ``anchors`` must be sorted by the first."""
    tails, chains = [], []
    for anchor in anchors:
        pile = bisect_left(tails, anchor[1])
        tails[pile : pile + 1] = [anchor[1]]
        chains[pile : pile + 1] = [(anchor, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        anchor, node = node
        subsequence.append(anchor)
    return subsequence[::-1]


def _match_prefix_and_suffix(
    left: Sequence[int], right: Sequence[int], left_range: range, right_range: range
) -> list[Pair]:
    max_matches = min(len(left_range), len(right_range))
    prefix_len = next(
        (n for n in range(max_matches) if left[left_range[n]] != right[right_range[n]]),
        max_matches,
    )
    suffix_len = next(
        (
            n
            for n in range(max_matches - prefix_len)
            if left[left_range[-1 - n]] != right[right_range[-1 - n]]
        ),
        max_matches - prefix_len,
    )
    return [
        (left_range[n], right_range[n])
        for n in [*range(prefix_len), *range(-suffix_len, 0)]
    ]
