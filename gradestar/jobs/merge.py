"""Incrementally merge new and corrected reports into a stored star schema, without a full reload.

A reload reassigns country and metric IDs; a merge never changes an existing ID. Merged facts are keyed by
country, metric and report date, so a correction replaces the earlier score and duplicates count once. A merge
can run on top of the output of a full load.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.jobs.stored_star import (
    add_new_countries,
    add_new_metrics,
    register_star,
    get_star_metadata,
    read_country_ids,
)
from gradestar.operators.joins import broadcast_if_small, skew_safe_join
from gradestar.operators.packed import PackedScores
from gradestar.plans.cleaning import score_sheet
from gradestar.plans.continents import read_lookup
from gradestar.plans.history import build_assessments
from gradestar.plans.star import DIM_METRIC, FACT_KEY, FACT_RATINGS
from gradestar.scratch import stage
from gradestar.sinks.store import ROWS_PER_PARTITION, Release, TableStore
from gradestar.sources.tables import read_rating_sheet

_EMPTY_BATCH_DIGEST = "0 reports"


class ChangedBatchError(ValueError):
    """Raised when a batch's reports have changed after later batches were merged on top of it."""


def merge_batch(
    release: Release,
    scores: PackedScores,
    lookup: DataFrame,
    batch_no: int,
    part_rows: int,
) -> None:
    """Upsert one staged batch of reports, rewriting only the affected partitions of the fact table."""
    country_ids = add_new_countries(release, scores.rows, lookup)
    metric_ids = add_new_metrics(release, scores)
    reports_with_ids = skew_safe_join(
        build_assessments(scores).rows,
        country_ids,
        ["country"],
        "inner",
        salt_by=["report_date"],
    )
    batch = scores.with_rows(reports_with_ids.drop("country")).checkpoint()

    def build_facts(reports: DataFrame) -> DataFrame:
        facts = (
            batch.with_rows(reports)
            .unpivot()
            .withColumn("metric_id", metric_ids[F.col("metric_no")])
        )
        return facts.select(*FACT_RATINGS.columns, F.lit(batch_no).alias("batch_no"))

    release.upsert(
        FACT_RATINGS.name,
        batch.rows,
        F.struct("country_id", "report_date"),
        lambda existing_facts, updates: _exclude_updated_facts(
            existing_facts, batch, metric_ids
        ).unionByName(updates),
        part_rows,
        build_facts,
    )


def read_denormalized_facts(store: TableStore) -> DataFrame:
    """Return the stored facts, one row per key, joined with their country names and metric codes."""
    release = store.current()
    facts = release.read(FACT_RATINGS.name)
    for dimension, join_key in (
        (release.read(DIM_METRIC.name), "metric_id"),
        (read_country_ids(release), "country_id"),
    ):
        facts = skew_safe_join(facts, dimension, [join_key], "inner", salt_by=FACT_KEY)
    return facts.select(
        *FACT_KEY, "country", "metric_code", "score_numeric", "batch_no"
    )


def incremental_star_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: Sequence[str] = ("2024-01-01", "2025-01-01"),
    first_batch_no: int = 1,
    database: str | None = None,
    date_formats: Sequence[str] = (),
    part_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Merge the sheet into the stored star schema, batched by arrival time, and return the final facts.

    A new batch begins at each of ``batch_starts``. To merge a later delivery as one batch, pass no starts
    and the next unused ``first_batch_no``. Each batch is committed as one release, with a checksum of its reports:
    an unchanged batch is skipped, the latest one is merged again if it has changed, and a change to an earlier one
    raises ``ChangedBatchError``. The catalog's tables and view are then updated to point to the result.
    """
    store = TableStore(spark, output_dir)
    sheet = read_rating_sheet(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    boundary_flags = [
        (F.col("received_at") >= F.lit(start).cast("timestamp_ntz")).cast("int")
        for start in batch_starts
    ]
    batch_no_col = sum(boundary_flags, F.lit(first_batch_no)).alias("batch_no")
    scores = score_sheet(sheet, batch_no_col, date_formats=date_formats)
    # Scan the input once and stage it partitioned by batch, so each merge reads only its own partition.
    staged_reports = stage(scores.rows, partition_by=["batch_no"])
    digests = dict.fromkeys(
        range(first_batch_no, first_batch_no + len(batch_starts) + 1),
        _EMPTY_BATCH_DIGEST,
    )
    digests |= _compute_batch_digests(scores.with_rows(staged_reports))

    for batch_no in _get_pending_batches(
        digests, get_star_metadata(store.current()).get("merged", {})
    ):
        batch = scores.with_rows(staged_reports.filter(F.col("batch_no") == batch_no))
        with store.release() as release:
            merge_batch(release, batch, lookup, batch_no, part_rows)
            get_star_metadata(release).setdefault("merged", {})[str(batch_no)] = (
                digests[batch_no]
            )
    register_star(store, database)
    return read_denormalized_facts(store)


def _compute_batch_digests(scores: PackedScores) -> dict[int, str]:
    """Return a digest per batch, made up of its report count and an order-independent checksum."""
    checksum_col = F.bit_xor(
        F.xxhash64("row_ord", "country", "report_date", *scores.word_names)
    )
    batch_stats = (
        scores.rows.groupBy("batch_no").agg(F.count("*"), checksum_col).collect()
    )
    if any(batch_no is None for batch_no, *_ in batch_stats):
        raise ValueError("reports without received_at belong to no batch")
    return {
        batch_no: f"{report_count} reports with checksum {checksum}"
        for batch_no, report_count, checksum in batch_stats
    }


def _get_pending_batches(
    digests: dict[int, str], merged_digests: dict[str, str]
) -> list[int]:
    pending = sorted(
        batch_no
        for batch_no, digest in digests.items()
        if merged_digests.get(str(batch_no)) != digest
    )
    if (
        merged_digests
        and pending
        and (first_pending := pending[0])
        < (latest_merged := max(map(int, merged_digests)))
    ):
        raise ChangedBatchError(
            f"batch {first_pending} has {digests[first_pending]} instead of {merged_digests.get(str(first_pending), _EMPTY_BATCH_DIGEST)}, and batch"
            f" {latest_merged} is already merged; deliver the changes as batch {latest_merged + 1}, or reload"
        )
    return pending


def _exclude_updated_facts(
    existing_facts: DataFrame, batch: PackedScores, metric_ids: Column
) -> DataFrame:
    """Return the existing facts that have no new score in the batch.

    The anti join uses the packed batch, which is usually small enough to broadcast.
    """
    updates = batch.rows.select(
        F.col("country_id").alias("new_country_id"),
        F.col("report_date").alias("new_date"),
        *batch.word_names,
    )
    metric_no = F.array_position(metric_ids, F.col("metric_id")).cast("int") - 1
    new_score = F.get(
        F.expr(f"array({', '.join(batch.score_expressions())})"), metric_no
    )
    is_same_report = F.expr("country_id = new_country_id AND report_date = new_date")
    return existing_facts.join(
        broadcast_if_small(updates), is_same_report & (new_score > 0), "anti"
    )
