"""Full loads: build the star schema from scratch, replace the old one and publish the dashboard view.

Each job stores its tables under ``output_dir`` and registers them in the catalog's ``database``, by default
the current one. Jobs are idempotent, including after an interrupted run. ``date_formats`` lists
additional date formats, in the syntax described by ``functions.dates.parse_date``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.jobs.stored_star import register_star, store_star
from gradestar.operators.joins import broadcast_if_small
from gradestar.plans.downloads import LINK_CLASS, get_latest_downloads
from gradestar.plans.star import Star, read_star
from gradestar.plans.workbooks import (
    RatingWorkbooks,
    build_workbook_star,
    open_lookup_workbooks,
)
from gradestar.scratch import checkpoint
from gradestar.sinks.store import TableStore
from gradestar.sources.tables import PUBLISHER_PAGES, RATING_WORKBOOKS
from gradestar.sources.workbooks import read_rating_workbook_files


def publish_star(
    star: Star,
    store: TableStore,
    database: str | None,
    date_formats: Sequence[str],
    **audit_tables: DataFrame
) -> DataFrame:
    """Write the star schema and any audit tables, update the catalog and return the dashboard view.

    Everything is computed and written before the catalog is updated, so a failed load leaves the
    previous tables and view unchanged.
    """
    store_star(star, store, date_formats, **audit_tables)
    return register_star(store, database)


def select_current_workbooks(
    pages: DataFrame,
    files: DataFrame,
    link_class: str,
    date_formats: Sequence[str] = (),
) -> tuple[RatingWorkbooks, DataFrame]:
    """Return the distinct workbooks that publishers currently link to, and an audit table with a row per publisher.

    The ``status`` column is ``ok``, or the reason the publisher contributes no data: ``no_link``,
    ``not_downloaded``, ``unreadable`` or a layout error.
    """
    latest_downloads = checkpoint(get_latest_downloads(pages, files, link_class))
    latest_files = files.join(
        broadcast_if_small(latest_downloads.select("file_id").distinct()),
        "file_id",
        "semi",
    )
    workbooks = RatingWorkbooks(latest_files, date_formats)
    status = F.when(F.col("download_url").isNull(), "no_link").otherwise(
        F.coalesce("verdict", F.lit("not_downloaded"))
    )
    publisher_status = latest_downloads.join(
        workbooks.verdicts(), "file_id", "left"
    ).select(*latest_downloads.columns, status.alias("status"))
    return workbooks, publisher_status


def star_schema_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load the wide sheet and the continent lookup into the star schema, and return the dashboard view."""
    return publish_star(
        read_star(spark, data_dir, date_formats),
        TableStore(spark, output_dir),
        database,
        date_formats,
    )


def workbook_folder_to_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    workbook_dir: str | None = None,
    lookup_dir: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load all rating workbooks and lookup workbooks into the star schema, and return the dashboard view.

    ``workbook_dir`` and ``lookup_dir`` are directories of XLSX files to read instead of the binary file tables.
    Invalid files are listed in ``rejected_workbooks`` and ``rejected_lookup_workbooks``.
    """
    workbooks = RatingWorkbooks(
        read_rating_workbook_files(spark, data_dir, workbook_dir), date_formats
    )
    lookups = open_lookup_workbooks(spark, data_dir, lookup_dir)
    return publish_star(
        build_workbook_star(workbooks, lookups.rows()),
        TableStore(spark, output_dir),
        database,
        date_formats,
        rejected_workbooks=workbooks.rejected(),
        rejected_lookup_workbooks=lookups.rejected(),
    )


def published_ratings_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    link_class: str = LINK_CLASS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load the workbook that each publisher currently links to, and return the dashboard view.

    ``publisher_ledger`` records the page and file selected for each publisher, or why there is none.
    """
    pages = PUBLISHER_PAGES.read_checked(spark, data_dir)
    files = RATING_WORKBOOKS.read_checked(spark, data_dir)
    workbooks, publisher_status = select_current_workbooks(
        pages, files, link_class, date_formats
    )
    lookups = open_lookup_workbooks(spark, data_dir)
    return publish_star(
        build_workbook_star(workbooks, lookups.rows()),
        TableStore(spark, output_dir),
        database,
        date_formats,
        publisher_ledger=publisher_status,
        rejected_lookup_workbooks=lookups.rejected(),
    )


def publisher_download_status(
    spark: SparkSession, data_dir: str, link_class: str = LINK_CLASS
) -> DataFrame:
    """Dry-run the refresh: return the page and file it would use for each publisher, or why there is none."""
    pages = PUBLISHER_PAGES.read(spark, data_dir)
    files = RATING_WORKBOOKS.read(spark, data_dir)
    _, publisher_status = select_current_workbooks(pages, files, link_class)
    return publisher_status
