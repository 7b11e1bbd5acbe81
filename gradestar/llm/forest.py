"""An LSH forest for maximum inner product search (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of 32-bit hashes, one bit per random hyperplane, so vectors that share a prefix form a
contiguous slice. A query descends to its longest matching prefix in every tree. All trees then ascend in lockstep,
one bit at a time, until their slices contain enough entries. An extra coordinate gives all vectors the same norm,
so a larger inner product corresponds to a smaller angle (Neyshabur and Srebro, 2015).
"""

from collections.abc import Iterator

import numpy as np

from gradestar.llm.arrays import concat_ranges

HASH_BITS = 32


class PrefixForest:
    """An LSH index over the rows of ``vectors``, which must be finite and non-zero."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 0):
        self.size = len(vectors)
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1] + 1, HASH_BITS), np.float32
        )
        # Centring preserves every query's ranking and lets the hyperplanes split the vectors evenly.
        centred = vectors / np.abs(vectors).max()
        centred -= centred.mean(axis=0)
        squared_norms = np.square(centred).sum(axis=1)
        hashes = self._hash(
            np.column_stack([centred, np.sqrt(squared_norms.max() - squared_norms)])
        )
        self._rows = np.argsort(hashes, axis=1, kind="stable").astype(np.int32)
        # Store the tree index in the bits above each hash so that the whole forest is one sorted array.
        self._tree_marks = np.arange(trees)[:, None] << HASH_BITS
        self._sorted = (
            self._tree_marks | np.take_along_axis(hashes, self._rows, axis=1)
        ).ravel()
        self._strings = hashes

    def candidates(
        self, queries: np.ndarray, entries: float, distinct: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's rows at the deepest level with at least ``entries`` entries and ``distinct`` rows."""
        hashes = self._query_strings(queries)
        depths = self._longest_matches(hashes).max(axis=0)
        starts, lengths = self._slices(hashes, depths)
        while len(
            active := np.flatnonzero((lengths.sum(axis=0) < entries) & (depths > 0))
        ):
            depths[active] -= 1
            starts[:, active], lengths[:, active] = self._slices(
                hashes[:, active], depths[active]
            )

        for query_index, depth in enumerate(depths.tolist()):
            row_ids = self._rows_in(starts[:, query_index], lengths[:, query_index])
            while len(row_ids) < distinct and depth > 0:
                depth -= 1
                row_ids = self._rows_in(*self._slices(hashes[:, query_index], depth))
            yield row_ids

    def entries_to_reach(self, query: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return, for each row, the minimum ``entries`` that guarantees it is a candidate for the query."""
        query_hashes = self._query_strings(query[None, :])
        depths = _common_prefix_length(
            self._tree_marks | self._strings[:, row_ids], query_hashes
        ).max(axis=0)
        entries_by_depth = self._slices(query_hashes, np.arange(HASH_BITS + 1))[1].sum(
            axis=0
        )
        return np.append(entries_by_depth, 0)[depths + 1] + 1

    def _hash(self, points: np.ndarray) -> np.ndarray:
        points = _max_abs_scale(points).astype(np.float32)
        return np.stack(
            [
                np.packbits(points @ planes > 0, axis=1).view("<u4")[:, 0]
                for planes in self._planes
            ]
        )

    def _query_strings(self, queries: np.ndarray) -> np.ndarray:
        return self._tree_marks | self._hash(
            np.column_stack([queries, np.zeros(len(queries))])
        )

    def _longest_matches(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's longest prefix match length. The best match is always next to its insertion point."""
        positions = np.searchsorted(self._sorted, hashes)
        before, after = (
            self._sorted.take(positions + offset, mode="clip") for offset in (-1, 0)
        )
        return np.maximum(
            _common_prefix_length(before, hashes), _common_prefix_length(after, hashes)
        )

    def _slices(
        self, hashes: np.ndarray, depths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        suffix_bits = HASH_BITS - depths
        prefixes = hashes >> suffix_bits
        starts = np.searchsorted(self._sorted, prefixes << suffix_bits)
        return (
            starts,
            np.searchsorted(self._sorted, (prefixes + 1) << suffix_bits) - starts,
        )

    def _rows_in(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        seen = np.zeros(self.size, bool)
        seen[self._rows.take(concat_ranges(starts, lengths))] = True
        return np.flatnonzero(seen)


def _max_abs_scale(points: np.ndarray) -> np.ndarray:
    """Scale each point to a maximum absolute value of 1 to avoid float32 overflow and underflow."""
    max_abs = np.abs(points).max(axis=1, keepdims=True)
    return points / np.where(max_abs > 0, max_abs, 1)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bits, or 0 for hashes from different trees."""
    return np.maximum(HASH_BITS - np.frexp(left ^ right)[1].astype(np.int64), 0)
