"""Prefilter texts to candidate passages where a pattern may reach its minimum alignment score, with no false negatives.

An alignment scores ``MATCH`` for its first matching word. Each later match adds ``MATCH`` minus the penalty for words
skipped since the previous one, which is a net gain only if the two are close together in both pattern and text. The
close word pairs that a passage shares with a pattern therefore give an upper bound on its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa

from ordermill.llm.alignment import GAP, MATCH, MISMATCH
from ordermill.llm.arrays import sizes_to_offsets, parent_indices, take_lists
from ordermill.llm.words import lookup_indices

_SKIP_PENALTY = min(MISMATCH, GAP)
# Maximum score gain from a match 1, 2, ... positions after the previous match.
_GAINS = range(MATCH, 0, -_SKIP_PENALTY)


class PairIndex:
    """Inverted index from close word pairs to patterns, built from each pattern's word codes and minimum score."""

    def __init__(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        word_bits: np.ndarray,
        min_scores: np.ndarray,
    ) -> None:
        sizes = np.diff(offsets)
        # Maximum alignment length. A longer one loses too much to skip penalties, even if the whole pattern matches.
        self._spans = (sizes + (MATCH * sizes - min_scores) // _SKIP_PENALTY).astype(
            np.int64
        )
        # If a single matching word reaches the minimum score, there may be no shared pair: every text is a candidate.
        self._unfiltered = np.flatnonzero((min_scores <= MATCH) & (sizes > 0))

        pairs, pair_ends, gains = _encode_close_pairs(codes, offsets)
        pattern_ids = parent_indices(offsets)[pair_ends]
        order = np.lexsort(
            (pairs, word_bits[pairs >> 32] + word_bits[codes[pair_ends]], pattern_ids)
        )
        order = order[
            ((MATCH < min_scores) & (min_scores <= MATCH * sizes))[pattern_ids[order]]
        ]
        pairs = pairs[order]
        pattern_ids = pattern_ids[order]
        gains = gains[order]
        group_starts = np.flatnonzero(
            (np.diff(pairs, prepend=-1) != 0) | (np.diff(pattern_ids, prepend=-1) != 0)
        )
        pairs = pairs[group_starts]
        pattern_ids = pattern_ids[group_starts]
        totals = np.add.reduceat(gains, group_starts, dtype=np.int32)

        # Prune each pattern's most common pairs, up to half of its required gain, and assume that they always match.
        cum_gains = sizes_to_offsets(totals)
        is_pruned = (
            2 * (cum_gains[1:] - cum_gains[np.searchsorted(pattern_ids, pattern_ids)])
            <= min_scores[pattern_ids] - MATCH
        )
        self._missing = np.ceil(
            min_scores
            - MATCH
            - np.bincount(pattern_ids, totals * is_pruned, len(sizes))
        ).astype(np.int64)

        postings = np.flatnonzero(~is_pruned)[
            np.argsort(pairs[~is_pruned], kind="stable")
        ]
        unique_pairs, posting_counts = np.unique(pairs[postings], return_counts=True)
        self._pairs = pa.array(unique_pairs)
        self._holder_bounds = sizes_to_offsets(posting_counts)
        self._patterns = pattern_ids[postings]
        self._totals = totals[postings]

    def passages(
        self, codes: np.ndarray, offsets: np.ndarray, batch_size: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, pattern index, start, end) word ranges covering every alignment that may qualify.

        Out-of-vocabulary words have code -1. Patterns are processed in batches of about ``batch_size`` pair matches.
        """
        for pattern_id in self._unfiltered.tolist():
            yield from (
                (row, pattern_id, 0, size)
                for row, size in enumerate(np.diff(offsets).tolist())
            )
        pairs, pair_ends, gains = _encode_close_pairs(codes, offsets)
        pair_idx = lookup_indices(self._pairs, pairs)
        hits = np.flatnonzero(pair_idx >= 0)
        pair_idx = pair_idx[hits]
        pair_ends = pair_ends[hits]
        gains = gains[hits]
        text_ends = offsets[1:][parent_indices(offsets)[pair_ends]]
        n_batches = ceil(np.diff(self._holder_bounds)[pair_idx].sum() / batch_size)
        for batch in range(n_batches):
            in_batch = self._patterns % n_batches == batch
            postings, posting_offsets = take_lists(
                np.flatnonzero(in_batch),
                sizes_to_offsets(in_batch)[self._holder_bounds],
                pair_idx,
            )
            hit_idx = parent_indices(posting_offsets)
            for pattern_id, first, last in self._runs(
                postings, pair_ends[hit_idx], text_ends[hit_idx], gains[hit_idx]
            ):
                row, span = int(np.searchsorted(offsets, first, side="right")) - 1, int(
                    self._spans[pattern_id]
                )
                yield row, pattern_id, max(
                    first - int(offsets[row]) - span, 0
                ), last - int(offsets[row]) + span

    def _runs(
        self,
        postings: np.ndarray,
        positions: np.ndarray,
        text_ends: np.ndarray,
        gains: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the pattern index and first and last start position of each run of windows with the required gain."""
        keys = self._patterns[postings] << 32 | positions
        order = np.argsort(keys)
        keys = keys[order]
        postings = postings[order]
        positions = positions[order]
        text_ends = text_ends[order]
        pattern_ids = keys >> 32
        gains = np.minimum(gains[order], self._totals[postings])
        window_ends = np.searchsorted(
            keys, keys + np.minimum(self._spans[pattern_ids], text_ends - positions)
        )
        cum_gains = sizes_to_offsets(gains)
        candidates = np.flatnonzero(
            cum_gains[window_ends] - cum_gains[:-1] >= self._missing[pattern_ids]
        )

        is_boundary = np.ones(len(candidates) + 1, bool)
        is_boundary[1:-1] = (np.diff(text_ends[candidates]) != 0) | (
            np.diff(keys[candidates]) > 2 * self._spans[pattern_ids[candidates[1:]]]
        )
        for first, last in zip(
            candidates[is_boundary[:-1]].tolist(), candidates[is_boundary[1:]].tolist()
        ):
            # Cap each pair's gain at its total in the pattern, however often the text repeats it.
            unique_postings, inverse = np.unique(
                postings[first : window_ends[last]], return_inverse=True
            )
            run_gain = np.minimum(
                np.bincount(inverse, gains[first : window_ends[last]]),
                self._totals[unique_postings],
            ).sum()
            if run_gain >= self._missing[pattern_ids[first]]:
                yield int(pattern_ids[first]), int(positions[first]), int(
                    positions[last]
                )


def _encode_close_pairs(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Encode each close word pair within a list as an int64, with its second word's position and its maximum gain."""
    codes, list_idx, is_known = (
        codes.astype(np.int64),
        parent_indices(offsets),
        codes >= 0,
    )
    results = []
    for distance, gain in enumerate(_GAINS, 1):
        pair_ends = (
            np.flatnonzero(
                is_known[:-distance]
                & is_known[distance:]
                & (list_idx[:-distance] == list_idx[distance:])
            )
            + distance
        )
        results.append(
            (
                codes[pair_ends - distance] << 32 | codes[pair_ends],
                pair_ends,
                np.full(len(pair_ends), gain, np.int8),
            )
        )
    return tuple(map(np.concatenate, zip(*results)))
