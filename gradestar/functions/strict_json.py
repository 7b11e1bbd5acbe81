"""Strict JSON parsing into variants, which distinguish a missing field from a null and ``"12"`` from ``12``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradestar.functions.expressions import bind, evaluate_once


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse a string column into a variant column, which is null unless the input is exactly one valid JSON value.

    Duplicate keys resolve to the last value. Spark only exposes this as a session setting, which is enabled
    here; its only effect is that objects with duplicate keys are parsed instead of rejected.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores anything after the first value. Wrap the input in an array with its own hash
    # as a sentinel, which is the second element only if the input was exactly one value.
    sentinel = F.xxhash64(input_col)
    wrapped = F.try_parse_json(
        F.concat(
            F.lit("["),
            F.col(input_col),
            F.lit(","),
            sentinel.cast("string"),
            F.lit("]"),
        )
    )
    value = bind(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            get_json_field(pair, "$[0]"),
        ),
    )
    return df.withColumn(output_col, evaluate_once(value))


def get_json_field(value: Column, path: str) -> Column:
    """Return the variant at a path, or SQL null if it is missing. A JSON null is returned as a variant value."""
    return F.try_variant_get(value, path, "variant")


def is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def as_string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return a JSON number without a fraction or exponent as a long, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("long"))
