"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# SQL window frame covering all rows before the current one.
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# SQL window frame covering the whole partition.
ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def quote_identifier(name: str) -> str:
    """Quote a Spark SQL identifier. Unquoted, a header such as ``r.1`` is parsed as a field of ``r``."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to one literal, which is much faster to build than a ``lit`` per element."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def struct_array_literal(rows: Iterable[Sequence], schema: str) -> Column:
    """Convert tuples to a literal array of structs with the given schema."""
    field_names = StructType.fromDDL(schema).names
    return nested_literal(
        [dict(zip(field_names, row, strict=True)) for row in rows],
        f"array<struct<{schema}>>",
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as a model's weights."""
    return spark.range(1, numPartitions=1).select(
        F.inline(struct_array_literal(rows, schema))
    )


def if_else(condition: Column, if_true: Column, if_false: Column) -> Column:
    """Call SQL's ``if``. It is cheaper than ``when`` inside higher-order functions, which run in interpreted mode."""
    return F.call_function("if", condition, if_true, if_false)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that a downstream filter doesn't recompute it.

    Catalyst pushes a filter below a projection by copying the projected expression into the filter.
    It can't do that with the output of a generator.
    """
    return F.explode(F.array(value))
