"""T-occurrence search over inverted lists using DivideSkip (Li, Lu and Lu, 2008).

A similar set must occur in at least T of the query's inverted lists. The lists are split by length: short lists
are merged with a heap, skipping sets that can't reach T, and long lists are only probed by binary search for the
remaining candidates.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from gradestar.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_row_ids,
    concat_ranges,
    run_starts,
)

# Cost of a binary search probe relative to a heap operation; a smaller value treats more lists as long.
_PROBE_COST = 0.002


class InvertedIndex:
    """An inverted index over a block of shingle sets, where a set's id is its position in the block.

    Near-duplicates share most of their shingles, so shingles that occur in exactly the same sets are stored as a
    single inverted list, weighted by the number of shingles it represents.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        order = np.argsort(shingles, kind="stable")
        set_ids = offsets_to_row_ids(offsets)[order]
        starts = run_starts(shingles[order])
        digests = np.add.reduceat(
            mix64(np.arange(1, len(offsets), dtype=np.uint64))[set_ids], starts
        )
        _, unique_indices, self._weights = np.unique(
            digests, return_index=True, return_counts=True
        )

        lengths = np.diff(starts, append=len(set_ids))[unique_indices]
        set_ids = set_ids[concat_ranges(starts[unique_indices], lengths)]
        self._list_bounds = lengths_to_offsets(lengths)
        list_ids = offsets_to_row_ids(self._list_bounds)
        self._holders = set_ids.tolist()
        # Concatenate all lists into one sorted array so that a single call can probe many of them.
        self._postings = list_ids * len(self.sizes) + set_ids
        self._lists_by_set = list_ids[np.argsort(set_ids, kind="stable")]
        self._set_bounds = lengths_to_offsets(
            np.bincount(set_ids, minlength=len(self.sizes))
        )

    def similar(
        self, query_id: int, threshold: Fraction, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap sizes of the sets whose similarity to the query is at least ``threshold``.

        ``mask`` selects the sets to consider. It may be shorter than the index, and must end before ``query_id``.
        """
        id_limit, query_size, (numer, denom) = (
            len(mask),
            int(self.sizes[query_id]),
            threshold.as_integer_ratio(),
        )
        sizes = self.sizes[:id_limit]
        mask = (
            mask
            & (sizes * denom >= query_size * numer)
            & (query_size * denom >= sizes * numer)
        )
        if not mask.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        min_overlap = -(
            -(query_size + int(sizes[mask].min())) * numer // (numer + denom)
        )

        list_ids = self._lists_by_set[
            self._set_bounds[query_id] : self._set_bounds[query_id + 1]
        ]
        starts = self._list_bounds[list_ids]
        ends = np.searchsorted(self._postings, list_ids * len(self.sizes) + id_limit)
        longest_first = np.argsort(starts - ends, kind="stable")
        list_ids = list_ids[longest_first]
        starts = starts[longest_first]
        ends = ends[longest_first]
        weights = self._weights[list_ids]

        max_long_weight = min(
            min_overlap - 1,
            min_overlap / (_PROBE_COST * log2(ends[0] - starts[0] + 1) + 1),
        )
        n_long = np.searchsorted(np.cumsum(weights), max_long_weight, side="right")
        short_lists = zip(
            starts[n_long:].tolist(), ends[n_long:].tolist(), weights[n_long:].tolist()
        )
        merged = merge_skip(
            self._holders, short_lists, min_overlap - int(weights[:n_long].sum())
        )
        candidates, overlaps = np.array(list(merged), np.int64).reshape(-1, 2).T
        candidates, overlaps = candidates[mask[candidates]], overlaps[mask[candidates]]

        # The query sorts after every candidate in each of its lists, so no probe goes out of bounds.
        probes = list_ids[:n_long, None] * len(self.sizes) + candidates
        overlaps = overlaps + weights[:n_long] @ (
            self._postings[np.searchsorted(self._postings, probes)] == probes
        )
        is_similar = (
            overlaps * denom >= (query_size + sizes[candidates] - overlaps) * numer
        )
        return candidates[is_similar], overlaps[is_similar]


def merge_skip(
    values: Sequence[int], lists: Iterable[tuple[int, int, int]], min_weight: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, total weight) for each value whose lists have a total weight of at least ``min_weight``.

    Each list is a sorted slice ``values[start:end]``, given as (start, end, weight).
    """
    heap = [
        (values[start], start, end, weight)
        for start, end, weight in lists
        if start < end
    ]
    heapify(heap)
    while heap:
        popped, total_weight = [], 0
        while heap and (total_weight < min_weight or heap[0][0] == popped[0][0]):
            popped.append(heappop(heap))
            total_weight += popped[-1][3]
        if total_weight < min_weight:
            return
        # No value below the last one popped can reach min_weight, so all popped lists skip ahead to it.
        target = popped[-1][0]
        if target == popped[0][0]:
            yield target, total_weight
            target += 1
        for _, position, end, weight in popped:
            position = bisect_left(values, target, position, end)
            if position < end:
                heappush(heap, (values[position], position, end, weight))
