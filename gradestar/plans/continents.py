"""The manually maintained continent lookup and the join fan-out caused by its duplicate keys.

The lookup is not deduplicated. A country listed ``m`` times has ``m`` copies of each fact, and the
dashboard view repeats all of them for each distinct continent that the country is listed under.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradestar.functions.headers import LayoutError
from gradestar.functions.text import normalize_key
from gradestar.operators.joins import skew_safe_join
from gradestar.plans.cleaning import cell_as_string, clean_sheet
from gradestar.sources.tables import CONTINENT_LOOKUP, read_rating_sheet

# Accepted header names for each of the two lookup columns.
LOOKUP_HEADERS = {"country": ("pays", "country"), "continent": ("continent",)}


def normalize_lookup(lookup: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the normalized ``country``, the unmodified ``continent`` and ``extra_cols`` from a raw lookup."""
    resolved_cols = {}
    for canonical_name, headers in LOOKUP_HEADERS.items():
        matches = [name for name in lookup.columns if name.strip().lower() in headers]
        if not matches:
            raise LayoutError(
                f"the lookup needs one of the columns {headers}, but has {lookup.columns}"
            )
        resolved_cols[canonical_name] = cell_as_string(matches[0])
    return lookup.select(
        normalize_key(resolved_cols["country"]).alias("country"),
        resolved_cols["continent"].alias("continent"),
        *extra_cols,
    )


def read_lookup(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read and normalize the ``continent_lookup`` table."""
    return normalize_lookup(CONTINENT_LOOKUP.read(spark, data_dir), *extra_cols)


def join_continent_lookup(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join to the lookup on ``country``, keeping every match. Unmatched rows get a null continent.

    This join does not handle skew, so it is intended for data already aggregated to a few rows per country.
    """
    return df.join(lookup, "country", "left")


def with_continents(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each row once per distinct continent of its country, treating null as a distinct value."""
    return join_continent_lookup(df, lookup.select("country", "continent").distinct())


def count_continent_copies(lookup: DataFrame) -> DataFrame:
    """Return distinct ``country`` and ``continent`` pairs with ``copies``, the country's lookup row count."""
    pair_counts_df = lookup.groupBy("country", "continent").count()
    return pair_counts_df.select(
        "country",
        "continent",
        F.sum("count").over(Window.partitionBy("country")).alias("copies"),
    )


def count_lookup_rows_per_country(lookup: DataFrame) -> DataFrame:
    """Count the ``lookup_rows`` and distinct ``continents`` of each country in the lookup."""
    pair_counts_df = (
        lookup.filter(F.col("country").isNotNull())
        .groupBy("country", "continent")
        .count()
    )
    return pair_counts_df.groupBy("country").agg(
        F.sum("count").alias("lookup_rows"), F.count("*").alias("continents")
    )


def with_copy_count(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``copies``, the number of times a load stores each fact for the row's ``country``."""
    copy_counts_df = lookup.groupBy("country").agg(F.count("*").alias("copies"))
    return df.join(copy_counts_df, "country", "left").fillna(1, "copies")


def reports_with_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned report to every matching lookup row, keeping reports with no match."""
    lookup = read_lookup(spark, data_dir, "row_ord").withColumnRenamed(
        "row_ord", "lookup_row_ord"
    )
    reports_df = clean_sheet(read_rating_sheet(spark, data_dir))
    enriched_df = skew_safe_join(
        reports_df, lookup, ["country"], "left", salt_by=["row_ord"]
    )
    return enriched_df.select(
        "row_ord", "lookup_row_ord", "country", "report_date", "continent"
    )
