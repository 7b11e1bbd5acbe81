"""Detect downgrades by replaying reports in arrival order.

As in the ``runs`` module, only packed rows are sorted, and each sorted batch is replayed independently. A
batch's first country may have earlier rows in other batches, so its results are reconciled afterwards.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradestar.operators.packed import PackedScores, PackedWord, unpack_score_matrix
from gradestar.operators.runs import change_mask
from gradestar.scratch import checkpoint

_REPLACEMENTS_SCHEMA = (
    "batch_no bigint, row_ord bigint, metric_no int, country string, report_date timestamp_ntz, new_score int,"
    " old_date timestamp_ntz, old_score int, provisional boolean, closes_batch boolean"
)


def replay_reports(reports: PackedScores, arrival_order: Sequence[str]) -> DataFrame:
    """Sort and replay the reports once, for reuse by :func:`find_downgrades` and :func:`select_final_grade_reports`.

    Output rows with a non-null ``metric_no`` are grade replacements; the rest are full reports.
    """
    words = reports.words
    schema = StructType.fromDDL(_REPLACEMENTS_SCHEMA)
    for field in reports.rows.drop(*schema.names).schema:
        schema.add(field.name, field.dataType)

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_no, batch in enumerate(
            batches, TaskContext.get().partitionId() << 32
        ):
            replacements, final_indices = _find_replacements_in_batch(
                batch, batch_no, words
            )
            final_reports = pa.table(
                {name: batch[name].take(final_indices) for name in batch.schema.names}
            )
            yield from pa.concat_tables(
                [replacements, final_reports], promote_options="default"
            ).to_batches()

    return checkpoint(
        reports.rows.orderBy("country", *arrival_order).mapInArrow(
            replay_partition, schema
        )
    )


def select_final_grade_reports(
    reports: PackedScores, replayed: DataFrame
) -> PackedScores:
    """Select the reports that set a country's final grade for at least one metric within their replay batch.

    Every current grade comes from one of these, so finding it does not require shuffling the other reports again.
    """
    return reports.with_rows(
        replayed.filter("metric_no IS NULL").select(*reports.rows.columns)
    )


def find_downgrades(
    reports: PackedScores,
    arrival_order: Sequence[str],
    replayed: DataFrame | None = None,
) -> DataFrame:
    """Return the ratings that lower the current grade, with ``old_score`` and ``new_score``.

    A rating replaces the current grade for its country and metric unless that grade has a later report date.
    Pass ``replayed`` to reuse an existing result of :func:`replay_reports`.
    """
    replay_df = replay_reports(reports, arrival_order) if replayed is None else replayed
    resolved = replay_df.filter("NOT provisional").unionByName(
        _resolve_provisional_replacements(replay_df)
    )
    return resolved.filter("new_score < old_score").select(
        "row_ord",
        reports.metric_code(),
        "country",
        "report_date",
        F.col("old_score").cast("double"),
        F.col("new_score").cast("double"),
    )


def _find_replacements_in_batch(
    batch: pa.RecordBatch, batch_no: int, words: tuple[PackedWord, ...]
) -> tuple[pa.Table, np.ndarray]:
    """Return the batch's downgrades, all replacements for its first country, and its last country's final grades.

    Also returns the indices of the rows that set a final grade for any country.
    """
    country_ids = batch["country"].dictionary_encode().indices.to_numpy()
    # Rank by date, then arrival. Ranks increase across countries, so the running maximum needs no reset.
    recency_rank = np.argsort(
        np.lexsort((batch["report_date"].to_numpy(), country_ids))
    )
    scores_by_metric = unpack_score_matrix(batch, words).T
    latest_rank = np.maximum.accumulate(
        np.where(scores_by_metric > 0, recency_rank, -1), axis=1
    )
    metric, row = np.nonzero(recency_rank == latest_rank)
    score = scores_by_metric[metric, row]
    country = country_ids[row]
    is_first = change_mask(metric) | change_mask(country)
    is_last = np.roll(is_first, -1)
    is_provisional = country == country_ids[0]
    closes_batch = is_last & (is_provisional | (country == country_ids[-1]))
    selected = np.flatnonzero(
        is_provisional | closes_batch | (~is_first & (score < np.roll(score, 1)))
    )
    replacements = pa.table(
        {
            "batch_no": np.full(len(selected), batch_no),
            "row_ord": batch["row_ord"].take(row[selected]),
            "metric_no": metric[selected].astype(np.int32),
            "country": batch["country"].take(row[selected]),
            "report_date": batch["report_date"].take(row[selected]),
            "new_score": score[selected],
            "old_date": batch["report_date"].take(
                pa.array(row[selected - 1], mask=is_first[selected])
            ),
            "old_score": pa.array(score[selected - 1], mask=is_first[selected]),
            "provisional": is_provisional[selected],
            "closes_batch": closes_batch[selected],
        }
    )
    return replacements, np.unique(row[is_last])


def _resolve_provisional_replacements(replayed: DataFrame) -> DataFrame:
    """Reconcile provisional replacements with the grade in effect at the start of their batch."""
    prior_batches = (
        Window.partitionBy("country", "metric_no")
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_keys = ["batch_no", "country", "metric_no"]
    initial_grades = replayed.filter("closes_batch").select(
        *join_keys,
        F.max(F.struct("report_date", "batch_no", "new_score"))
        .over(prior_batches)
        .alias("standing")
    )

    def replaces_initial_grade(date_column: str) -> Column:
        return F.col("standing").isNull() | (
            F.col(date_column) >= F.col("standing.report_date")
        )

    confirmed = (
        replayed.filter("provisional")
        .join(initial_grades, join_keys, "left")
        .filter(replaces_initial_grade("report_date"))
    )
    old_score = F.when(
        replaces_initial_grade("old_date"), F.col("old_score")
    ).otherwise(F.col("standing.new_score"))
    return confirmed.withColumn("old_score", old_score).drop("standing")
