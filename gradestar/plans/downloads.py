"""Resolve workbook download links from publishers' landing pages. No network requests are made."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.expressions import bind, evaluate_once
from gradestar.functions.links import (
    decode_attribute,
    extract_first_anchor_href,
    resolve_url,
)
from gradestar.functions.text import strip_text
from gradestar.operators.joins import broadcast_if_small, skew_safe_join
from gradestar.operators.ordering import with_lag
from gradestar.operators.spreading import repartition_if_small
from gradestar.scratch import checkpoint
from gradestar.sources.tables import PUBLISHER_PAGES

# CSS class of the download button on publisher pages.
LINK_CLASS = "cmp-download__action"


def extract_download_links(
    pages_df: DataFrame, link_class: str = LINK_CLASS
) -> DataFrame:
    """Replace each page's ``html`` with the ``href`` and ``download_url`` of its first download link."""
    href, download_url = _link_columns(link_class)
    return (
        repartition_if_small(pages_df, "page_id")
        .withColumn("href", href)
        .withColumn("download_url", download_url)
        .drop("html")
    )


def find_link_changes(pages_df: DataFrame, link_class: str = LINK_CLASS) -> DataFrame:
    """Return fetches whose link differs from the page's previous link. Fetches without a link are ignored."""
    links_df = checkpoint(
        extract_download_links(pages_df, link_class).drop("href")
    ).filter(F.col("download_url").isNotNull())
    lagged_df = with_lag(
        links_df, "url", ["fetched_at", "page_id"], "download_url", "previous_url"
    )
    return lagged_df.filter(~F.col("download_url").eqNullSafe(F.col("previous_url")))


def get_latest_downloads(
    pages_df: DataFrame, files_df: DataFrame, link_class: str = LINK_CLASS
) -> DataFrame:
    """Return the latest ``page_id`` per page ``url``, with its ``download_url`` and that URL's latest ``file_id``.

    The last two are null if the link or download is missing; there is no fallback to older fetches. The
    latest fetches are selected from metadata alone, so only their HTML is parsed.
    """
    latest_pages_df = pages_df.join(
        broadcast_if_small(_get_latest_fetches(pages_df, "page_id").drop("url")),
        "page_id",
        "semi",
    )
    latest_files_df = _get_latest_fetches(files_df, "file_id").withColumnRenamed(
        "url", "download_url"
    )
    links_df = extract_download_links(latest_pages_df, link_class)
    downloads_df = skew_safe_join(
        links_df, latest_files_df, ["download_url"], "left", salt_by=["page_id"]
    )
    return downloads_df.select("url", "page_id", "download_url", "file_id")


def first_download_link(
    spark: SparkSession, data_dir: str, link_class: str = LINK_CLASS
) -> DataFrame:
    """Return the first workbook link on each fetched page, as both the raw ``href`` and an absolute URL."""
    links_df = extract_download_links(PUBLISHER_PAGES.read(spark, data_dir), link_class)
    return links_df.select("page_id", "href", "download_url")


def download_link_changes(
    spark: SparkSession, data_dir: str, link_class: str = LINK_CLASS
) -> DataFrame:
    """Return the fetches where a publisher's download link changed, indicating that a reload is needed."""
    return find_link_changes(PUBLISHER_PAGES.read(spark, data_dir), link_class)


@cache
def _link_columns(link_class: str) -> tuple[Column, Column]:
    """Build the ``href`` and ``download_url`` expressions. Cached because they are large."""
    href = bind(
        decode_attribute(extract_first_anchor_href(F.col("html"), link_class)),
        strip_text,
    )
    return evaluate_once(href), evaluate_once(resolve_url(F.col("url"), F.col("href")))


def _get_latest_fetches(fetches_df: DataFrame, id_col: str) -> DataFrame:
    return fetches_df.groupBy("url").agg(
        F.max(F.struct("fetched_at", id_col))[id_col].alias(id_col)
    )
