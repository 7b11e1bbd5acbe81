"""Streaming jobs that incrementally update the rating tables from sheet rows and workbooks.

Reports can arrive years late and must still be counted, so a watermark could never safely evict state.
State is therefore stored in the published tables, and each micro-batch is merged in with regular joins and
aggregations, which also distribute a skewed country across many tasks. The state is split into small partitions
by country, and a micro-batch reads and rewrites only the partitions that contain its countries.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.operators.downgrades import (
    select_final_grade_reports,
    find_downgrades,
    replay_reports,
)
from gradestar.operators.joins import broadcast_if_small
from gradestar.plans.cleaning import score_sheet
from gradestar.plans.continents import read_lookup
from gradestar.plans.dashboard import (
    aggregate_continent_totals,
    mean_score,
    sum_totals_exprs,
)
from gradestar.plans.sheets import unpivot_ratings
from gradestar.plans.workbooks import RatingWorkbooks
from gradestar.scratch import checkpoint
from gradestar.sinks.store import ROWS_PER_PARTITION, Release, TableStore
from gradestar.sources.tables import RATING_SHEET, RATING_WORKBOOKS
from gradestar.sources.workbooks import stream_workbook_folder
from gradestar.streaming.runner import run_stream

_ARRIVAL_ORDER = ("received_at", "row_ord")


class OutOfOrderError(ValueError):
    """Raised when a report was received before one that an earlier batch already applied for the same country."""


def ingest_workbooks(
    release: Release, files: DataFrame, date_formats: Sequence[str] = ()
) -> None:
    """Append the files' ratings to ``workbook_ratings`` and one row per file to ``workbook_ledger``."""
    workbooks = RatingWorkbooks(files, date_formats)
    reports = checkpoint(workbooks.reports())
    release.append("workbook_ratings", unpivot_ratings(reports))
    row_score_sum = F.aggregate(
        "ratings.score_numeric", F.lit(0.0), lambda acc, score: acc + score
    )
    file_stats = reports.groupBy("file_id").agg(
        F.count("*").alias("reports"),
        F.sum(F.array_size("ratings")).alias("ratings"),
        F.sum(row_score_sum).alias("score_sum"),
    )
    verdict = F.col("verdict")
    status = (
        F.when(verdict == "ok", "loaded")
        .when(verdict == "unreadable", verdict)
        .otherwise("bad_layout")
    )
    ledger = (
        workbooks.verdicts()
        .withColumn("status", status)
        .join(file_stats, "file_id", "left")
    )
    release.append(
        "workbook_ledger", ledger.fillna(0, ["reports", "ratings", "score_sum"])
    )


def update_monthly_averages(
    release: Release, sheet: DataFrame, lookup: DataFrame
) -> None:
    """Merge sheet rows into ``monthly_averages``, which stores running totals alongside the averages."""
    month = F.trunc(F.col("report_date").cast("date"), "month").alias("report_month")
    batch_totals = aggregate_continent_totals(score_sheet(sheet), lookup, month).drop(
        "country"
    )
    stored_totals = release.read_or_empty(
        "monthly_averages", batch_totals.schema
    ).select(*batch_totals.columns)
    grouped = batch_totals.union(stored_totals).groupBy(
        "continent", "type", "report_month"
    )
    release.replace(
        "monthly_averages",
        grouped.agg(*sum_totals_exprs(), mean_score().alias("avg_score")),
    )


def upsert_standing_grades(release: Release, sheet: DataFrame, part_rows: int) -> None:
    """Upsert sheet rows into ``standing_grades``, keeping the latest grade per country and metric."""
    scores = score_sheet(sheet).checkpoint()
    count_exprs = ", ".join(
        f"count_if({score} > 0)" for score in scores.score_expressions()
    )
    times_rated = scores.rows.groupBy("country").agg(
        F.expr(f"array({count_exprs})").alias("times_rated")
    )
    latest = scores.with_rows(
        scores.latest("country").rows.join(times_rated, "country", "left")
    ).checkpoint()
    changes = latest.unpivot().select(
        "country",
        "metric_code",
        "score_numeric",
        "report_date",
        "row_ord",
        F.col("times_rated")[F.col("metric_no")].alias("times_rated"),
    )
    release.upsert(
        "standing_grades", changes, F.col("country"), _merge_latest_grades, part_rows
    )


def raise_downgrade_alerts(release: Release, sheet: DataFrame, part_rows: int) -> None:
    """Append a row to ``downgrade_alerts`` for each incoming grade that replaces a higher current grade.

    ``standing_reports`` persists the current grades between batches as packed rows. The stored rows for the
    batch's countries are replayed before the incoming rows.
    """
    incoming = score_sheet(sheet, "received_at").rated().checkpoint()
    country = F.col("country")
    countries = broadcast_if_small(incoming.rows.select(country).distinct())
    reports = incoming
    if "standing_reports" in release:
        affected_partitions = release.read_parts_of(
            "standing_reports", countries, country
        )
        stored_reports = checkpoint(
            affected_partitions.join(countries, "country", "semi")
        )
        _validate_arrival_order(incoming.rows, stored_reports)
        reports = incoming.with_rows(incoming.rows.unionByName(stored_reports))
    replayed = replay_reports(reports, _ARRIVAL_ORDER)
    release.append(
        "downgrade_alerts", find_downgrades(reports, _ARRIVAL_ORDER, replayed)
    )
    release.upsert(
        "standing_reports",
        checkpoint(
            select_final_grade_reports(reports, replayed)
            .latest("country", order=["report_date", *_ARRIVAL_ORDER])
            .rows
        ),
        country,
        lambda stored, changes: changes.unionByName(
            stored.join(countries, "country", "anti")
        ),
        part_rows,
    )


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Ingest ratings from workbooks as they arrive, and return the ledger of all processed files.

    If ``workbook_dir`` is set, stream XLSX files from that directory instead of the binary workbook table.
    """
    if workbook_dir:
        files = stream_workbook_folder(spark, workbook_dir, files_per_batch)
    else:
        files = RATING_WORKBOOKS.stream(spark, data_dir, files_per_batch).select(
            "file_id", "file_bytes"
        )
    store = TableStore(spark, output_dir)
    run_stream(
        files,
        store,
        "workbook_ingest",
        partial(ingest_workbooks, date_formats=date_formats),
        poll_seconds,
    )
    return store.read("workbook_ledger").select(
        "file_id", "status", "reports", "ratings", "score_sum"
    )


def stream_dashboard_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the monthly mean score per continent and type as sheet rows arrive."""
    store = TableStore(spark, output_dir)
    apply_batch = partial(update_monthly_averages, lookup=read_lookup(spark, data_dir))
    run_stream(
        _read_sheet_stream(spark, data_dir, files_per_batch),
        store,
        "monthly_averages",
        apply_batch,
        poll_seconds,
    )
    return store.read("monthly_averages").drop("score_sum")


def stream_current_ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    part_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Maintain a table of current grades, handling reports that arrive out of order.

    A batch rewrites at most about ``part_rows`` stored rows per country in the batch, regardless of table size.
    """
    store = TableStore(spark, output_dir)
    sheet = _read_sheet_stream(spark, data_dir, files_per_batch)
    run_stream(
        sheet,
        store,
        "standing_grades",
        partial(upsert_standing_grades, part_rows=part_rows),
        poll_seconds,
    )
    return store.read("standing_grades")


def stream_downgrade_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    part_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Emit an alert whenever an incoming report lowers a country's current grade on a metric.

    Each batch is ordered by ``received_at``. Alerts cannot be retracted, so a batch fails with
    :class:`OutOfOrderError` if it contains a report received before any of its country's current grades.
    """
    store = TableStore(spark, output_dir)
    sheet = _read_sheet_stream(spark, data_dir, files_per_batch)
    run_stream(
        sheet,
        store,
        "downgrade_alerts",
        partial(raise_downgrade_alerts, part_rows=part_rows),
        poll_seconds,
    )
    return store.read("downgrade_alerts")


def _read_sheet_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the rating sheet, dropping unused columns up front because a micro-batch can't prune its scan later."""
    return RATING_SHEET.stream(spark, data_dir, files_per_batch).drop(
        "report_type", "assessor", "remarks"
    )


def _validate_arrival_order(incoming: DataFrame, stored_reports: DataFrame) -> None:
    first_incoming = incoming.groupBy("country").agg(
        F.min(F.struct(*_ARRIVAL_ORDER)).alias("first")
    )
    last_stored = stored_reports.groupBy("country").agg(
        F.max(F.struct(*_ARRIVAL_ORDER)).alias("last")
    )
    if (
        late_row := first_incoming.join(last_stored, "country")
        .filter("first < last")
        .first()
    ):
        raise OutOfOrderError(
            f"row {late_row.first.row_ord} of {late_row.country!r} was received before row {late_row.last.row_ord}, whose alerts"
            " are final; deliver files in order of received_at, or start afresh with all files in one batch"
        )


def _merge_latest_grades(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep the latest grade per country and metric, re-aggregating only the countries in ``changes``."""
    countries = broadcast_if_small(changes.select("country").distinct())
    candidates = stored.join(countries, "country", "semi").unionByName(changes)
    latest_grades = candidates.groupBy("country", "metric_code").agg(
        F.max(F.struct("report_date", "row_ord", "score_numeric")).alias("grade"),
        F.sum("times_rated").alias("times_rated"),
    )
    return stored.join(countries, "country", "anti").unionByName(
        latest_grades.select("*", "grade.*").drop("grade")
    )
