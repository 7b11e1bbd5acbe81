"""A fixed-size cache of results for short text segments, reused across tasks within each Python worker."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession

from gradestar.llm.arrays import binary_rows, lengths_to_offsets, mix64, utf8_bytes

SLOTS = 2**20

# A slot stores a segment and its result, each encoded as a one-byte length prefix followed by the payload.
_SEGMENT_CELL_BYTES = 24


class WorkerCache:
    """A direct-mapped cache where a collision evicts the existing entry. Oversized segments and results aren't cached.

    A worker keeps a broadcast value for as long as its tasks use it, so broadcasting an empty list gives each worker
    private storage for its table that is released when the job ends. Losing a table only causes recomputation.
    """

    def __init__(self, spark: SparkSession, result_bytes: int):
        self._shape = SLOTS, _SEGMENT_CELL_BYTES + 1 + result_bytes
        self._holder = spark.sparkContext.broadcast([])

    def lookup(
        self, segments: pa.Array, compute: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return the binary result for each non-empty segment, passing cache misses to ``compute``."""
        holder = self._holder.value
        if not holder:
            holder.append(np.zeros(self._shape, np.uint8))
        table = holder[0]
        result_width = self._shape[1] - _SEGMENT_CELL_BYTES

        keys, key_fits = _encode_fixed_width(segments, _SEGMENT_CELL_BYTES)
        slots = reduce(
            lambda acc, word: mix64(acc ^ word), keys.view(np.uint64).T, np.uint64(0)
        ) % len(table)
        entries = table[slots]
        is_hit = key_fits & (entries[:, :_SEGMENT_CELL_BYTES] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        computed = pa.array(
            compute(segments.take(misses).cast(pa.string()).to_pylist()), pa.binary()
        )
        encoded_results, result_fits = _encode_fixed_width(computed, result_width)
        is_cacheable = result_fits & key_fits[misses]
        table[slots[misses[is_cacheable]]] = np.hstack(
            [keys[misses[is_cacheable]], encoded_results[is_cacheable]]
        )
        results = pa.concat_arrays(
            [_decode_fixed_width(entries[hits, _SEGMENT_CELL_BYTES:]), computed]
        )
        return results.take(np.argsort(np.append(hits, misses), kind="stable"))


def _encode_fixed_width(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as length-prefixed rows of ``width`` bytes, and a mask of those that fit without truncation."""
    data, offsets = utf8_bytes(values)
    lengths = np.diff(offsets)
    cells = sliding_window_view(np.pad(data, (1, width)), width)[offsets[:-1]]
    cells[:, 0] = np.minimum(lengths, width)
    cells *= np.arange(width, dtype=np.uint8) <= cells[:, :1]
    return cells, lengths < width


def _decode_fixed_width(cells: np.ndarray) -> pa.Array:
    lengths, payload = cells[:, 0], cells[:, 1:]
    return binary_rows(
        payload[np.arange(payload.shape[1], dtype=np.uint8) < lengths[:, None]],
        lengths_to_offsets(lengths),
    )
