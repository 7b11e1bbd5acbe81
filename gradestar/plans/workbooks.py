"""Build ratings, the continent lookup and the star schema from XLSX workbooks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.expressions import nested_literal
from gradestar.functions.grades import FAMILIES
from gradestar.functions.text import normalize_key
from gradestar.operators.joins import broadcast_if_small, skew_safe_join
from gradestar.operators.ordering import assign_row_numbers, with_lag
from gradestar.plans.continents import LOOKUP_HEADERS
from gradestar.plans.sheets import score_rows, unpivot_ratings, with_layout
from gradestar.plans.star import (
    DIM_METRIC,
    Star,
    distinct_countries,
    link_country,
    number_countries,
    project_fact,
)
from gradestar.scratch import checkpoint, stage
from gradestar.sinks.store import TableStore
from gradestar.sources.tables import LOOKUP_WORKBOOKS, RATING_WORKBOOKS
from gradestar.sources.workbooks import (
    NULL_VALUES,
    PREAMBLE_ROWS,
    read_rating_workbook_files,
    read_workbooks,
    read_workbook_folder,
)


class RatingWorkbooks:
    """A set of rating workbooks, parsed once, each with a layout inferred from its own header row."""

    def __init__(self, files: DataFrame, date_formats: Sequence[str] = ()):
        self._chunks = checkpoint(with_layout(read_workbooks(files)))
        self._date_formats = date_formats

    def verdicts(self) -> DataFrame:
        """Return a ``verdict`` per ``file_id``: ``ok``, a layout error, or ``unreadable`` with a ``problem``."""
        status = F.when(F.col("problem").isNotNull(), "unreadable").otherwise(
            F.col("verdict")
        )
        return self._chunks.filter(F.col("chunk_no") == 0).select(
            "file_id", status.alias("verdict"), "problem"
        )

    def rejected(self) -> DataFrame:
        """Return the :meth:`verdicts` of the files that fail validation and are not loaded."""
        return self.verdicts().filter(F.col("verdict") != "ok")

    def reports(self) -> DataFrame:
        """Return the cleaned reports from accepted files, each with its ``ratings`` array."""
        return score_rows(
            self._chunks.select("*", F.inline("rows")),
            "file_id",
            date_formats=self._date_formats,
        )


class LookupWorkbooks:
    """A set of country-to-continent lookup workbooks with headers in the first row."""

    def __init__(self, files: DataFrame):
        def find_column_index(headers: Sequence[str]) -> Column:
            matches = F.transform(
                "header_cells", lambda header: normalize_key(header).isin(*headers)
            )
            return F.nullif(F.array_position(matches, True), F.lit(0)).cast("int") - 1

        status = F.when(F.col("problem").isNotNull(), "unreadable")
        for role in LOOKUP_HEADERS:
            status = status.when(F.col(f"{role}_col_no").isNull(), f"no_{role}_column")
        chunks = read_workbooks(files, skip_rows=0).withColumns(
            {
                f"{role}_col_no": find_column_index(headers)
                for role, headers in LOOKUP_HEADERS.items()
            }
        )
        self._chunks = checkpoint(chunks.withColumn("verdict", status.otherwise("ok")))

    def rejected(self) -> DataFrame:
        """Return the files that are unreadable or missing the country or continent column."""
        files = self._chunks.filter(
            (F.col("chunk_no") == 0) & (F.col("verdict") != "ok")
        )
        return files.select("file_id", "verdict", "problem")

    def rows(self) -> DataFrame:
        """Return the normalized ``country`` and the ``continent`` where either is non-null, keeping duplicates."""
        entries = self._chunks.filter(F.col("verdict") == "ok").select(
            "*", F.inline("rows")
        )
        return entries.select(
            "file_id",
            "row_no",
            normalize_key(F.get("cells", "country_col_no")).alias("country"),
            F.get("cells", "continent_col_no").alias("continent"),
        ).dropna("all", subset=["country", "continent"])


def open_lookup_workbooks(
    spark: SparkSession, data_dir: str, lookup_dir: str | None = None
) -> LookupWorkbooks:
    """Read lookup workbooks from ``lookup_dir`` if given, otherwise from the ``lookup_workbooks`` table."""
    return LookupWorkbooks(
        read_workbook_folder(spark, lookup_dir)
        if lookup_dir
        else LOOKUP_WORKBOOKS.read(spark, data_dir)
    )


def explode_workbook_cells(chunks: DataFrame) -> DataFrame:
    """Explode the output of ``read_workbooks`` into one row per non-null cell, with its column header."""
    rows = chunks.select("file_id", "header_cells", F.inline("rows"))
    cells = rows.select("*", F.posexplode("cells").alias("col_no", "value")).filter(
        F.col("value").isNotNull()
    )
    return cells.select(
        "file_id",
        "row_no",
        "col_no",
        F.get("header_cells", "col_no").alias("header"),
        "value",
    )


def build_workbook_star(workbooks: RatingWorkbooks, lookup: DataFrame) -> Star:
    """Build the star schema from workbooks, treating their rows as concatenated in ``file_id`` order."""
    reports = stage(workbooks.reports())
    country_ids = number_countries(reports, F.struct("file_id", "row_no"))
    metric_columns = (
        unpivot_ratings(reports)
        .select("metric_code", "type", "file_id", "col_no")
        .distinct()
    )
    metrics = metric_columns.groupBy("metric_code", "type").agg(
        F.min(F.struct("file_id", "col_no")).alias("first_seen")
    )
    family_order = F.array_position(
        nested_literal([family.type for family in FAMILIES], "array<string>"),
        F.col("type"),
    )
    dim_metric = assign_row_numbers(
        metrics, [family_order, "first_seen"], "metric_id"
    ).select(*DIM_METRIC.columns)
    ratings = unpivot_ratings(
        link_country(reports, country_ids, lookup, report_key=["file_id", "row_no"])
    )
    # Any header can introduce a metric, so the size of this dimension is unbounded.
    fact = project_fact(
        skew_safe_join(
            ratings,
            dim_metric,
            ["metric_code", "type"],
            "left",
            salt_by=["file_id", "row_no"],
        )
    )
    return Star(distinct_countries(country_ids, lookup), dim_metric, fact)


def diff_workbook_versions(files: DataFrame) -> DataFrame:
    """Compare each accepted file with the previous accepted version from the same ``url``.

    Within a file, the score for a country, date and metric comes from the last row that grades it.
    """
    workbooks = RatingWorkbooks(files)
    accepted = files.select("file_id", "url", "fetched_at").join(
        workbooks.rejected(), "file_id", "anti"
    )
    versions = with_lag(
        accepted, "url", ["fetched_at", "file_id"], "file_id", "previous_file_id"
    )
    # A file is the new version in its own diff and the old version in the next file's diff.
    diff_inputs = versions.filter(F.col("previous_file_id").isNotNull()).select(
        "file_id",
        "previous_file_id",
        F.explode(F.array("previous_file_id", "file_id")).alias("source_id"),
    )
    reports = (
        workbooks.reports()
        .withColumnRenamed("file_id", "source_id")
        .join(broadcast_if_small(diff_inputs), "source_id")
    )
    assessment_keys = ["file_id", "country", "report_date"]

    def get_last_score(file_id_col: str) -> Column:
        return F.max_by(
            "score_numeric",
            F.when(F.col("source_id") == F.col(file_id_col), F.col("row_no")),
        )

    score_pairs = (
        unpivot_ratings(reports)
        .groupBy(*assessment_keys, "metric_code", "previous_file_id")
        .agg(
            get_last_score("previous_file_id").alias("old_score"),
            get_last_score("file_id").alias("new_score"),
        )
    )
    old_score = F.col("old_score")
    new_score = F.col("new_score")
    change_kind = (
        F.when(old_score.isNull(), "added")
        .when(new_score.isNull(), "removed")
        .otherwise("regraded")
    )
    return score_pairs.filter(~old_score.eqNullSafe(new_score)).select(
        *assessment_keys,
        "metric_code",
        "previous_file_id",
        change_kind.alias("change_kind"),
        old_score,
        new_score,
    )


def read_rating_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
    preamble_rows: int = PREAMBLE_ROWS,
    null_texts: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Return the cells below each rating workbook's header and publish failures to ``unreadable_workbooks``."""
    files = read_rating_workbook_files(spark, data_dir, workbook_dir)
    chunks = checkpoint(read_workbooks(files, preamble_rows, null_texts))
    TableStore(spark, output_dir).publish(
        "unreadable_workbooks", chunks.select("file_id", "problem").dropna()
    )
    return explode_workbook_cells(chunks)


def read_lookup_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Combine the continent workbooks into one lookup and list invalid files in ``rejected_lookup_workbooks``."""
    workbooks = open_lookup_workbooks(spark, data_dir, lookup_dir)
    TableStore(spark, output_dir).publish(
        "rejected_lookup_workbooks", workbooks.rejected()
    )
    return workbooks.rows()


def workbook_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings that were added, removed or regraded between consecutive versions of a workbook."""
    return diff_workbook_versions(RATING_WORKBOOKS.read(spark, data_dir))
