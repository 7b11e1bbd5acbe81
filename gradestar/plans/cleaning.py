"""Clean and score the reports in a raw wide sheet.

A wide sheet has one row per report: a unique ``row_ord`` giving its position, the country in the first
data column, a date column and one column per metric. ``date_formats`` arguments specify additional formats,
which are tried after the defaults and use the syntax described in ``functions.dates.parse_date``.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.dates import DATE_FORMATS, parse_mixed_date
from gradestar.functions.expressions import evaluate_once, quote_identifier
from gradestar.functions.grades import FAMILIES, MetricFamily
from gradestar.functions.headers import WideLayout, detect_layout
from gradestar.functions.text import normalize_key
from gradestar.operators.ordering import assign_row_numbers
from gradestar.operators.packed import PackedScores, assign_words, pack_scores
from gradestar.operators.spreading import repartition_if_small
from gradestar.scratch import checkpoint
from gradestar.sources.tables import read_rating_sheet

# Ingestion metadata columns (row position and arrival time). They are not part of the sheet's data.
BOOKKEEPING_COLUMNS = ("row_ord", "received_at")


def cell_columns(sheet_df: DataFrame) -> list[str]:
    return [name for name in sheet_df.columns if name not in BOOKKEEPING_COLUMNS]


def layout_of(
    sheet_df: DataFrame, families: Sequence[MetricFamily] = FAMILIES
) -> WideLayout:
    """Detect the sheet's layout without reading any rows. Raises ``LayoutError`` if columns are missing."""
    return detect_layout(cell_columns(sheet_df), families)


def cell_as_string(column: str) -> Column:
    """Cast a sheet column to string, quoting its name to allow special characters."""
    return F.col(quote_identifier(column)).cast("string")


@cache
def date_in(column: str, *date_formats: str) -> Column:
    """Parse a sheet column as a date, or null if invalid. Cached because the expression is large."""
    return parse_mixed_date(cell_as_string(column), (*DATE_FORMATS, *date_formats))


def drop_missing_key(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``country``, including blank rows, and normalize the remaining country names."""
    return df.filter(F.col("country").isNotNull()).withColumn(
        "country", normalize_key(F.col("country"))
    )


def drop_invalid_dates(df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the ``report_date`` strings and drop rows that fail to parse."""
    parsed_df = df.withColumn(
        "report_date", evaluate_once(date_in("report_date", *date_formats))
    )
    return parsed_df.filter(F.col("report_date").isNotNull())


def filter_valid_reports(df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Keep rows with a country and a valid date. Duplicates are preserved."""
    return drop_invalid_dates(drop_missing_key(df), date_formats)


def select_cells(
    sheet_df: DataFrame, layout: WideLayout, *extra_cols: Column | str
) -> DataFrame:
    """Select ``row_ord``, the raw ``country`` and ``report_date`` strings, and ``extra_cols``."""
    selected_df = sheet_df.select(
        "row_ord",
        cell_as_string(layout.country).alias("country"),
        cell_as_string(layout.report_date).alias("report_date"),
        *extra_cols,
    )
    return repartition_if_small(selected_df, "row_ord")


def clean_sheet(sheet_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the sheet's valid reports with ``row_ord``, ``country``, ``report_date`` and ``extra_cols``."""
    return filter_valid_reports(
        select_cells(sheet_df, layout_of(sheet_df), *extra_cols)
    )


def score_sheet(
    sheet_df: DataFrame,
    *extra_cols: Column | str,
    families: Sequence[MetricFamily] = FAMILIES,
    date_formats: Sequence[str] = (),
) -> PackedScores:
    """Clean the sheet as in :func:`clean_sheet` and convert its grades to packed scores."""
    layout = layout_of(sheet_df, families)
    words = assign_words(layout.metrics)
    cells_df = select_cells(
        sheet_df, layout, *extra_cols, *(word.cells() for word in words)
    )
    scores = pack_scores(cells_df, words)
    return scores.with_rows(filter_valid_reports(scores.rows, date_formats))


def read_scores(spark: SparkSession, data_dir: str) -> PackedScores:
    """Read and score the ``rating_sheet`` table. This is the starting point for most queries."""
    return score_sheet(read_rating_sheet(spark, data_dir))


def parse_report_dates(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the date of every sheet row, returning null for missing or invalid dates."""
    sheet_df = read_rating_sheet(spark, data_dir)
    raw_dates_df = repartition_if_small(
        sheet_df.select(
            "row_ord", cell_as_string(layout_of(sheet_df).report_date).alias("text")
        ),
        "row_ord",
    )
    return raw_dates_df.select(
        "row_ord", date_in("text", *date_formats).alias("report_date")
    )


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet rows with a country and a valid date, numbered consecutively from 1."""
    reports_df = checkpoint(clean_sheet(read_rating_sheet(spark, data_dir)))
    numbered_df = assign_row_numbers(reports_df, ["row_ord"], "report_no")
    return numbered_df.select("row_ord", "report_no", "country", "report_date")


def scored_wide_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned reports in wide format, with grades replaced by scores and 0 for unrated cells."""
    sheet_df = read_rating_sheet(spark, data_dir)
    scores = score_sheet(sheet_df)
    expr_by_column = {
        metric.column: score_expr
        for metric, score_expr in zip(scores.metrics, scores.score_expressions())
    }
    ordered_exprs = [
        f"double({expr_by_column[name]}) AS {quote_identifier(name)}"
        for name in sheet_df.columns
        if name in expr_by_column
    ]
    return scores.rows.selectExpr("row_ord", "country", "report_date", *ordered_exprs)


def long_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the cleaned reports to one row per valid grade, for both metric families."""
    ratings_df = read_scores(spark, data_dir).unpivot()
    return ratings_df.select(
        "row_ord", "metric_code", "type", "country", "report_date", "score_numeric"
    )
