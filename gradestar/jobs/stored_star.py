"""Manage the star schema in a table store: overwrite it, extend its dimensions and register it in the catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradestar.functions.expressions import nested_literal
from gradestar.operators.packed import PackedScores
from gradestar.plans.quality import QUARANTINE_TABLE
from gradestar.plans.star import (
    DASHBOARD_VIEW,
    DIM_COUNTRY,
    DIM_METRIC,
    FACT_RATINGS,
    Star,
    distinct_countries,
    number_countries,
    number_metrics,
    read_star,
    salted_view_query,
    scored_metrics,
)
from gradestar.sinks.catalog import Catalog
from gradestar.sinks.store import Release, TableStore

# Audit tables for changes made after a full load. They reference that load's IDs, so the next full load drops them.
REPLAYED_REPORTS = "replayed_reports"
COUNTRY_CORRECTIONS = "country_corrections"


def get_star_metadata(release: Release) -> dict:
    """Return the mutable job metadata for the stored star schema. Each full load resets it."""
    return release.notes.setdefault("star", {})


def store_star(
    star: Star,
    store: TableStore,
    date_formats: Sequence[str] = (),
    **audit_tables: DataFrame
) -> None:
    """Overwrite the three star schema tables and any audit tables in one release."""
    with store.release() as release:
        if release.tables.pop(REPLAYED_REPORTS, None):
            # The quarantine table is stale: replayed rows were removed from it, but the new load may reject them again.
            release.tables.pop(QUARANTINE_TABLE, None)
        release.tables.pop(COUNTRY_CORRECTIONS, None)
        release.notes["star"] = {"date_formats": list(date_formats)}
        release.replace_all(star._asdict() | audit_tables)


def load_if_absent(store: TableStore, data_dir: str) -> None:
    """Run a full load if no star schema has been published yet, so repair jobs have tables to work on."""
    if FACT_RATINGS.name not in store.current():
        store_star(read_star(store.spark, data_dir), store)


def register_star(store: TableStore, database: str | None) -> DataFrame:
    """Register the latest release's three tables and the dashboard view in the catalog, and return the view."""
    release = store.current()
    catalog = Catalog(store.spark, database)
    query = salted_view_query(Star(*map(release.read, Star._fields)), catalog.qualify)
    catalog.reset_schema(views=[DASHBOARD_VIEW.name], tables=reversed(Star._fields))
    for table in (DIM_COUNTRY, DIM_METRIC, FACT_RATINGS):
        catalog.register_table(release, table)
    return catalog.create_view(DASHBOARD_VIEW.name, query)


def read_country_ids(release: Release) -> DataFrame:
    return release.read(DIM_COUNTRY.name).select("country", "country_id").distinct()


def add_new_countries(
    release: Release, reports: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Append new countries to the dimension and return all countries with their IDs. Retired IDs are never reused."""
    existing_countries = release.read_or_empty(DIM_COUNTRY.name, DIM_COUNTRY.schema)
    retired_ids = release.read_or_empty(COUNTRY_CORRECTIONS, "old_id bigint").select(
        "old_id"
    )
    max_id = (
        existing_countries.select("country_id")
        .union(retired_ids)
        .agg(F.max("country_id"))
        .first()[0]
        or 0
    )
    first_occurrences = reports.groupBy("country").agg(
        F.min("row_ord").alias("row_ord")
    )
    new_ids = number_countries(
        first_occurrences.join(existing_countries, "country", "anti"), start=max_id + 1
    )
    release.append(DIM_COUNTRY.name, distinct_countries(new_ids, lookup))
    return read_country_ids(release)


def add_new_metrics(release: Release, scores: PackedScores) -> Column:
    """Append new metrics to the dimension and return the IDs of ``scores.metrics`` as an array column.

    Only the sheet's own metrics are collected to the driver, regardless of how many earlier loads have stored.
    """
    codes = [metric.code for metric in scores.metrics]
    matching_metrics = F.collect_list(
        F.when(F.col("metric_code").isin(codes), F.struct("metric_code", "metric_id"))
    )
    max_id, existing_metrics = (
        release.read_or_empty(DIM_METRIC.name, DIM_METRIC.schema)
        .agg(F.max("metric_id"), matching_metrics)
        .first()
    )
    ids_by_code = dict(existing_metrics)
    if len(ids_by_code) < len(codes):
        new_metrics = scored_metrics(scores).filter(
            ~F.col("metric_code").isin(list(ids_by_code))
        )
        appended_metrics = release.append(
            DIM_METRIC.name, number_metrics(new_metrics, start=(max_id or 0) + 1)
        )
        ids_by_code |= {
            row.metric_code: row.metric_id for row in appended_metrics.collect()
        }
    return nested_literal([ids_by_code.get(code) for code in codes], "array<bigint>")
