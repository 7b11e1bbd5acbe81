"""Represent texts as sets of hashed word shingles."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradestar.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    row_sums,
)
from gradestar.llm.words import split_on_whitespace


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored in a flat array. Set i is ``hashes[bounds[i]:bounds[i + 1]]``, in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def keys(self) -> np.ndarray:
        """Return a 64-bit fingerprint for each set. Equal sets have equal fingerprints."""
        return row_sums(self.hashes, self.bounds, np.uint64).view(np.int64)

    def checks(self) -> np.ndarray:
        """Return a second 64-bit fingerprint. The risk of both colliding is negligible even among trillions of sets."""
        return row_sums(mix64(self.hashes), self.bounds, np.uint64).view(np.int64)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_offsets(sizes),
        )


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text, lower-casing ASCII letters only.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    padded_hashes, starts = words.padded_hashes(gap=width)
    rolling_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]

    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = mix64(rolling_hashes[concat_ranges(starts, shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_duplicate = np.zeros(len(hashes) + 1, bool)
    is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
    is_duplicate[offsets] = False
    duplicate_indices = np.flatnonzero(is_duplicate)
    return ShingleSets(
        np.delete(hashes, duplicate_indices),
        offsets - np.searchsorted(duplicate_indices, offsets),
    )
