"""Order-dependent operators that avoid putting all rows, or all rows of one key, in a single window partition.

A global sort produces partitions of roughly equal size regardless of key skew; a key with a third of the
rows spans a third of the partitions. Rows are numbered within their partition, then offset by the total size
of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradestar.functions.expressions import nested_literal
from gradestar.scratch import checkpoint

# ``monotonically_increasing_id`` stores the partition id in its upper bits and the row number in the lower 33.
_ROW_BITS = 33


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from ``start``, like ``row_number`` over the whole table.

    ``order_by`` must have no ties. The sorted rows are checkpointed, so the numbers are stable across
    reads and executor failures.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(id_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(id_column, _ROW_BITS)
    row_in_partition = F.col(id_column) % (1 << _ROW_BITS)
    num_partitions = sorted_df.rdd.getNumPartitions()
    partition_sizes = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(num_partitions - 1)), initial=start
    )
    offset = nested_literal(list(offsets), "array<bigint>")[partition_id]
    return sorted_df.withColumn(id_column, offset + row_in_partition)


def factorize_key(
    df: DataFrame, key: str, order_by: Column | str, id_column: str, start: int = 1
) -> DataFrame:
    """Assign each distinct key a dense id, in order of first appearance. Return the key and id columns."""
    first_seen = df.groupBy(key).agg(F.min(order_by).alias("first_seen"))
    return assign_row_numbers(first_seen, ["first_seen"], id_column, start).drop(
        "first_seen"
    )


def with_lag(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the previous row's ``value_column`` within each key, like ``lag``, even for keys too large for one task."""
    numbered = assign_row_numbers(df, [key, *order_by], "number")
    lagged = numbered.select(
        key,
        (F.col("number") + 1).alias("number"),
        F.col(value_column).alias(output_column),
    )
    return numbered.join(lagged, [key, "number"], "left").select(
        *df.columns, output_column
    )
