"""Local sequence alignment using the Smith-Waterman algorithm (1981)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Match score, mismatch penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1


def find_best_alignment(query: np.ndarray, target: np.ndarray) -> tuple[int, int, int]:
    """Return ``(score, query_end, target_end)`` for the best local alignment. Ties resolve to the first one found.

    Only one row of the scoring matrix is kept in memory. Horizontal gaps are scored by adding each cell's cumulative
    gap penalty, taking the running maximum of the row, and subtracting the penalty again.
    """
    gap_penalties = GAP * np.arange(len(target) + 1)
    row_scores = np.zeros(len(target) + 1, np.int64)
    best_alignment = 0, 0, 0
    for query_end, element in enumerate(query.tolist(), 1):
        diagonal_scores = row_scores[:-1] + np.where(
            target == element, MATCH, -MISMATCH
        )
        row_scores[1:] = np.maximum(
            np.maximum(diagonal_scores, row_scores[1:] - GAP), 0
        )
        row_scores = np.maximum.accumulate(row_scores + gap_penalties) - gap_penalties
        target_end = int(row_scores.argmax())
        if row_scores[target_end] > best_alignment[0]:
            best_alignment = int(row_scores[target_end]), query_end, target_end
    return best_alignment


def find_alignment_start(
    query: np.ndarray, target: np.ndarray, query_end: int, target_end: int
) -> int:
    """Return the best alignment's start index in ``target`` by aligning backwards from its end positions."""
    return (
        target_end
        - find_best_alignment(query[:query_end][::-1], target[:target_end][::-1])[2]
    )


def iter_alignments(
    query: np.ndarray, target: np.ndarray, min_score: float
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(score, query_end, target_start, target_end)`` for alignments that score at least ``min_score``.

    Finds the best alignment, then repeats the search in the target segments on either side of it.
    """
    pending_ranges = [(0, len(target))]
    while pending_ranges:
        segment_start, segment_end = pending_ranges.pop()
        segment = target[segment_start:segment_end]
        # Upper bound on the score: at best, every query element that occurs in the segment is a match.
        if (
            MATCH * sum(map(set(segment.tolist()).__contains__, query.tolist()))
            < min_score
        ):
            continue
        score, query_end, end = find_best_alignment(query, segment)
        if score >= max(min_score, MATCH):
            start = find_alignment_start(query, segment, query_end, end)
            yield score, query_end, segment_start + start, segment_start + end
            pending_ranges += [
                (segment_start, segment_start + start),
                (segment_start + end, segment_end),
            ]
