"""Partition rows into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Each pass computes exact byte and row counts between candidate boundaries (probes), across all partitions. Only
intervals containing a splitter that is still out of tolerance are refined with 256 finer probes in the next pass.
The full rows are shuffled once, at the end. Shards are subdivided into ranges, and the counts determine each
range's starting slot, so multiple tasks can number a shard's rows in parallel.
"""

from base64 import b64encode
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradestar.functions.expressions import nested_literal, if_else
from gradestar.scratch import stage
from gradestar.session import get_shuffle_partitions

# Bytes stored per document in addition to its text, for the id.
RECORD_OVERHEAD = 8

# Limit on the number of ranges that shards are split into. Bounds each pass's histogram at about a million rows.
_MAX_RANGES = 4096
# Splitters within a shard only balance tasks, so they may deviate by this fraction of the range size.
_RANGE_TOLERANCE = 0.25
_TIE_BREAK_BYTES = 8


class _Interval(NamedTuple):
    """Histogram bin summarising the rows whose keys fall between two adjacent probes."""

    low: bytes
    high: bytes
    size: int
    rows: int
    largest_row: int


def document_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + RECORD_OVERHEAD


def text_shuffle_key() -> Column:
    """Return a sort key that shuffles documents deterministically and keeps identical texts adjacent."""
    return _to_sortable_bytes(F.xxhash64("text"))


def write_shards(
    docs: DataFrame, output_dir: str, shards: int, tolerance: float = 0.001
) -> None:
    """Write shuffled documents as Parquet partitioned by ``shard``. ``output_dir`` must not already exist."""
    sharded = assign_shards(
        docs, text_shuffle_key(), document_size(), F.col("doc_id"), shards, tolerance
    )
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )


def assign_shards(
    df: DataFrame,
    key: Column,
    size: Column,
    tie_breaker: Column,
    shards: int,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` (consecutive from 0 per shard), ordered by the string or binary key.

    Each shard's byte size is within a relative ``tolerance`` of the mean, or within the largest row's size if that
    is greater. Rows with equal keys stay in one shard where this bound allows; otherwise they are split by the
    integer ``tie_breaker``. Rows with the same key and tie-breaker always share a shard, but get distinct slots.
    A null key is treated as empty, and a null size or tie-breaker as 0. With fewer rows than shards, some shards
    are empty. ``df`` is read twice.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    tie_breaker_bytes = _to_sortable_bytes(
        F.coalesce(tie_breaker.cast("bigint"), F.lit(0))
    )
    sort_key = F.concat(
        F.coalesce(key.cast("binary"), F.lit(b"")), F.lit(b"\0"), tie_breaker_bytes
    ).alias("key")
    keys = stage(
        df.select(sort_key, F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"))
    )

    ranges_per_shard = -(
        -min(get_shuffle_partitions(df.sparkSession), _MAX_RANGES) // shards
    )
    splitters, row_offsets = _find_splitters(keys, shards, ranges_per_shard, tolerance)
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    keyed = df.select(sort_key, F.struct("*").alias("row"))
    shuffled = keyed.withColumn("range", _bisect_right(splitters)).repartitionById(
        shards * ranges_per_shard, "range"
    )
    shard = F.expr(f"CAST(range DIV {ranges_per_shard} AS INT)")
    local_index = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    numbered = shuffled.withColumn(
        "slot",
        nested_literal(slot_offsets, "array<bigint>")[F.col("range")] + local_index,
    )
    row = F.col("row").withField("shard", shard).withField("slot", F.col("slot"))
    return numbered.select(row.alias("row")).select("row.*")


def _find_splitters(
    keys: DataFrame, shards: int, ranges_per_shard: int, tolerance: float
) -> tuple[list[bytes], list[int]]:
    """Return the start key of each range except the first, and the global row offset of every range."""
    intervals = _build_histogram(keys, F.lit(1))
    total_size = sum(interval.size for interval in intervals)
    max_row_size = max((interval.largest_row for interval in intervals), default=0)
    range_size = total_size / (shards * ranges_per_shard)
    while True:
        byte_offsets = list(
            accumulate((interval.size for interval in intervals), initial=0)
        )
        edges, to_refine = [], set()
        for i in range(1, shards * ranges_per_shard if total_size else 1):
            target = i * range_size
            bin_index = bisect_right(byte_offsets, target) - 1
            edge = bin_index + (
                byte_offsets[bin_index + 1] - target < target - byte_offsets[bin_index]
            )
            edges.append(edge)
            low, high = intervals[bin_index][:2]
            max_error = (
                _RANGE_TOLERANCE * range_size
                if i % ranges_per_shard
                else tolerance * total_size / shards / 2
            )
            if low[:-_TIE_BREAK_BYTES] == high[:-_TIE_BREAK_BYTES]:
                max_error = max(max_error, max_row_size / 2)
            if abs(byte_offsets[edge] - target) > max_error and low != high:
                to_refine.add(intervals[bin_index])
        if not to_refine:
            break
        intervals = sorted(
            [*set(intervals) - to_refine, *_refine_intervals(keys, sorted(to_refine))]
        )

    row_offsets = list(accumulate((interval.rows for interval in intervals), initial=0))
    splitters = [intervals[edge].low for edge in edges if edge < len(intervals)]
    return splitters, [0, *(row_offsets[edge] for edge in edges)]


def _refine_intervals(
    keys: DataFrame, intervals: Sequence[_Interval]
) -> list[_Interval]:
    """Subdivide each interval on the first byte at which its keys differ."""
    bin_index = F.col("place")
    binned = keys.withColumn(
        "place", _bisect_right([interval.low for interval in intervals]) - 1
    )
    matched = binned.filter(
        F.col("key")
        <= F.get(_binary_array([interval.high for interval in intervals]), bin_index)
    )
    prefix_lengths = [
        len(commonprefix([interval.low, interval.high])) + 1 for interval in intervals
    ]
    return _build_histogram(
        matched, F.get(nested_literal(prefix_lengths, "array<int>"), bin_index)
    )


def _build_histogram(keys: DataFrame, prefix_length: Column) -> list[_Interval]:
    aggregates = (
        F.min("key"),
        F.max("key"),
        F.sum("size"),
        F.count("*"),
        F.max("size"),
    )
    bins = (
        keys.groupBy(F.substring("key", F.lit(1), prefix_length).alias("probe"))
        .agg(*aggregates)
        .collect()
    )
    return sorted(
        _Interval(bytes(low), bytes(high), *stats) for _, low, high, *stats in bins
    )


def _bisect_right(boundaries: Sequence[bytes]) -> Column:
    """Count the sorted boundaries less than or equal to the row's key, using binary search."""
    sorted_keys = _binary_array(boundaries)
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(count: Column, step: Column) -> Column:
        return if_else(
            F.get(sorted_keys, count + step - 1) <= F.col("key"), count + step, count
        )

    return F.aggregate(steps, F.lit(0), advance)


def _binary_array(values: Sequence[bytes]) -> Column:
    return nested_literal(
        [b64encode(value).decode() for value in values], "array<binary>"
    )


def _to_sortable_bytes(value: Column) -> Column:
    """Encode a signed 64-bit integer as eight bytes, preserving sort order."""
    return F.unhex(F.lpad(F.hex(value.bitwiseXOR(-(2**63))), 2 * _TIE_BREAK_BYTES, "0"))
