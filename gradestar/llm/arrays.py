"""Ragged NumPy arrays: one flat array of values, and ``offsets`` such that row i is ``offsets[i]:offsets[i + 1]``."""

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start:start + length``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def count_in_rows(
    row_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of row index and 32-bit value, with the count of each."""
    pairs = np.sort(row_ids << 32 | values.astype(np.int64))
    starts = run_starts(pairs)
    distinct_pairs = pairs[starts]
    return (
        distinct_pairs >> 32,
        distinct_pairs & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers so that every output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    return values ^ (values >> 29)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the row offsets."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data_buffer]
    )
