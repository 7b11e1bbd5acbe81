"""Load multiple sheets with different layouts.

Each sheet's layout is inferred from its header row using column expressions and attached to its rows as
columns, so a single query plan can load any number of layouts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.expressions import bind, evaluate_once
from gradestar.functions.grades import (
    COMPLIANCE,
    EFFECTIVENESS,
    FAMILIES,
    MetricFamily,
    score_grade,
)
from gradestar.functions.headers import classify_headers, get_layout_status
from gradestar.operators.joins import skew_safe_join
from gradestar.operators.spreading import repartition_if_small
from gradestar.plans.cleaning import filter_valid_reports
from gradestar.sinks.store import TableStore
from gradestar.sources.tables import SHEET_ROWS
from gradestar.sources.workbooks import PREAMBLE_ROWS

HEADER_ROW = PREAMBLE_ROWS + 1


def with_layout(
    sheets: DataFrame, families: Sequence[MetricFamily] = FAMILIES
) -> DataFrame:
    """Replace ``header_cells`` with the layout columns ``verdict``, ``date_col_no`` and ``metrics``."""

    def build_layout(roles: Column) -> Column:
        date_columns = F.filter(roles, lambda column: column["role"] == "report_date")
        metric_columns = F.filter(
            roles, lambda column: column["metric_code"].isNotNull()
        )
        return F.struct(
            get_layout_status(roles).alias("verdict"),
            F.get(date_columns, 0)["col_no"].alias("date_col_no"),
            F.transform(
                metric_columns, lambda column: column.dropFields("header")
            ).alias("metrics"),
        )

    layout = evaluate_once(
        bind(classify_headers(F.col("header_cells"), families), build_layout)
    )
    return (
        sheets.withColumn("layout", layout)
        .select("*", "layout.*")
        .drop("header_cells", "layout")
    )


def score_rows(
    rows: DataFrame,
    sheet_key: str,
    families: Sequence[MetricFamily] = FAMILIES,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert rows with ``cells`` and layout columns into cleaned reports.

    Returns the sheet's key, ``row_no``, ``country``, ``report_date`` and ``ratings``, an array of
    ``(col_no, metric_code, type, score_numeric)``. Sheets whose ``verdict`` is not ``ok`` are skipped.
    """

    def build_rating(metric: Column) -> Column:
        grade = F.get("cells", metric["col_no"])
        scores = (
            F.when(metric["role"] == family.type, score_grade(grade, family))
            for family in families
        )
        return F.struct(
            metric["col_no"].alias("col_no"),
            metric["metric_code"].alias("metric_code"),
            metric["role"].alias("type"),
            F.coalesce(*scores).cast("double").alias("score_numeric"),
        )

    raw_columns = {
        "country": F.get("cells", 0),
        "report_date": F.get("cells", "date_col_no"),
    }
    reports = filter_valid_reports(
        rows.filter(F.col("verdict") == "ok").withColumns(raw_columns), date_formats
    )
    ratings = F.filter(
        F.transform("metrics", build_rating), lambda rating: rating["score_numeric"] > 0
    )
    return reports.select(
        sheet_key,
        "row_no",
        "country",
        "report_date",
        evaluate_once(ratings).alias("ratings"),
    )


def unpivot_ratings(reports: DataFrame) -> DataFrame:
    """Explode the ``ratings`` array from :func:`score_rows` into one row per rating."""
    return reports.select("*", F.inline("ratings")).drop("ratings")


def extract_grid_headers(grid: DataFrame) -> DataFrame:
    """Extract each sheet's ``header_cells`` from a table of ``sheet_id``, ``row_no`` and ``cells``."""
    return grid.filter(F.col("row_no") == HEADER_ROW).select(
        "sheet_id", F.col("cells").alias("header_cells")
    )


def detect_grid_layouts(grid: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add layout columns to ``sheets``, including sheets whose header row is missing from the grid."""
    return with_layout(sheets.join(extract_grid_headers(grid), "sheet_id", "left"))


def validate_layouts(grid: DataFrame) -> DataFrame:
    """Return each sheet's validation status, a summary of detected columns and its non-empty data row count."""
    is_data_row = (F.col("row_no") > HEADER_ROW) & F.exists(
        "cells", lambda cell: cell.isNotNull()
    )
    sheets = grid.groupBy("sheet_id").agg(F.count_if(is_data_row).alias("data_rows"))

    def count_metric_columns(family: MetricFamily) -> Column:
        columns = F.filter("metrics", lambda metric: metric["role"] == family.type)
        return F.coalesce(F.array_size(columns), F.lit(0)).cast("long")

    return detect_grid_layouts(grid, sheets).select(
        "sheet_id",
        "verdict",
        "date_col_no",
        count_metric_columns(COMPLIANCE).alias("tc_columns"),
        count_metric_columns(EFFECTIVENESS).alias("eff_columns"),
        "data_rows",
    )


def extract_grid_ratings(
    grid: DataFrame, layouts: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cell with a valid grade in the grid's reports."""
    data_rows = repartition_if_small(
        grid.filter(F.col("row_no") > HEADER_ROW), "sheet_id", "row_no"
    )
    rows_with_layout = skew_safe_join(
        data_rows, layouts, ["sheet_id"], "inner", salt_by=["row_no"]
    )
    ratings = unpivot_ratings(
        score_rows(rows_with_layout, "sheet_id", date_formats=date_formats)
    )
    return ratings.select(
        "sheet_id",
        "row_no",
        "col_no",
        "country",
        "report_date",
        "metric_code",
        "type",
        "score_numeric",
    )


def sheet_header_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's normalized headers and identify its country, date and metric columns."""
    headers = extract_grid_headers(SHEET_ROWS.read(spark, data_dir))
    return headers.select("sheet_id", F.inline(classify_headers(F.col("header_cells"))))


def sheet_layout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate sheet layouts before loading and report the reason for each failure."""
    return validate_layouts(SHEET_ROWS.read(spark, data_dir))


def mixed_layout_sheets_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load sheets with different layouts into ``sheet_ratings``, a long-format table of scores.

    ``sheet_layouts`` is published in the same release. Its ``verdict`` column holds each sheet's validation
    status, which is the rejection reason for a skipped sheet.
    """
    grid = SHEET_ROWS.read_checked(spark, data_dir)
    with TableStore(spark, output_dir).release() as release:
        layouts = release.replace(
            "sheet_layouts",
            detect_grid_layouts(grid, grid.select("sheet_id").distinct()),
        )
        return release.replace(
            "sheet_ratings", extract_grid_ratings(grid, layouts, date_formats)
        )
