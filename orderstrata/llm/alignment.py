"""Sequence alignment algorithms: Smith-Waterman for edited text, patience diff for lines."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def smith_waterman(query: np.ndarray, target: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in ``target``.

    Only one row of the scoring matrix is stored. Each cell packs its score into the upper 32 bits
    and its start offset into the lower 32, so taking a maximum also propagates the start. Gaps
    within a row reduce to a running maximum after removing each column's cumulative gap penalty.
    """
    score_scale = 1 << 32
    initial_row = np.arange(len(target) + 1)
    gap_penalties = initial_row * (GAP * score_scale)
    row, best_cell, end = initial_row, 0, 0
    for symbol in query:
        diagonal = row[:-1] + np.where(
            target == symbol, MATCH * score_scale, MISMATCH * score_scale
        )
        row = np.maximum(row + GAP * score_scale, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[column := row.argmax()] // score_scale > best_cell // score_scale:
            best_cell, end = row[column], column
    return int(best_cell // score_scale), int(best_cell % score_scale), int(end)


def patience_diff(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of aligned elements, in increasing order for both sequences.

    The common prefix and suffix are matched first. Among elements that occur exactly once in each
    sequence, the longest common subsequence provides the anchors. The ranges between anchors are
    then aligned in the same way.
    """
    matches = []
    pending_ranges = [(0, len(left), 0, len(right))]
    while pending_ranges:
        left_lo, left_hi, right_lo, right_hi = pending_ranges.pop()
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_lo] == right[right_lo]
        ):
            matches.append((left_lo, right_lo))
            left_lo, right_lo = left_lo + 1, right_lo + 1
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_hi - 1] == right[right_hi - 1]
        ):
            left_hi, right_hi = left_hi - 1, right_hi - 1
            matches.append((left_hi, right_hi))
        left_unique, right_unique = _unique_positions(
            left, left_lo, left_hi
        ), _unique_positions(right, right_lo, right_hi)
        anchors = _longest_increasing_subsequence(
            [
                (left_idx, right_unique[key])
                for key, left_idx in left_unique.items()
                if key in right_unique
            ]
        )
        matches += anchors
        for left_idx, right_idx in [*anchors, (left_hi, right_hi)] if anchors else []:
            if left_lo < left_idx and right_lo < right_idx:
                pending_ranges.append((left_lo, left_idx, right_lo, right_idx))
            left_lo, right_lo = left_idx + 1, right_idx + 1
    return sorted(matches)


def _unique_positions(
    sequence: Sequence[Hashable], lo: int, hi: int
) -> dict[Hashable, int]:
    counts = Counter(sequence[lo:hi])
    return {sequence[idx]: idx for idx in range(lo, hi) if counts[sequence[idx]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, tail_nodes = [], []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        tail_nodes[pile_idx : pile_idx + 1] = [
            (pair, tail_nodes[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = tail_nodes[-1] if tail_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
