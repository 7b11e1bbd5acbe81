"""Detect runs of consecutive equal scores over time (gaps and islands).

Using ``lag`` and ``lead`` would sort every individual rating and put a country's entire history for a
metric in one task. Instead, only the packed rows are sorted. Runs are detected for all metrics at once
within each sorted batch, and the few runs at batch boundaries are merged afterwards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradestar.operators.packed import PackedScores, PackedWord, unpack_score_matrix
from gradestar.scratch import checkpoint

_RUNS_SCHEMA = (
    "country string, metric_no int, valid_from timestamp_ntz, valid_to timestamp_ntz,"
    " score int, previous_score int, ratings bigint, at_edge boolean"
)


def compute_score_runs(assessments: PackedScores) -> DataFrame:
    """Return one row per maximal run of equal scores for each ``country`` and ``metric_no``.

    The input must have one row per country and ``report_date``. Each run has a ``score``, a ``ratings`` count
    and a start date, ``valid_from``. ``valid_to`` is the start date of the next run and ``previous_score`` is
    the score of the previous run; each is null if that run does not exist.
    """
    words = assessments.words

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _find_runs_in_batch(batch, words)

    runs_df = checkpoint(
        assessments.rows.orderBy("country", "report_date").mapInArrow(
            find_runs, _RUNS_SCHEMA
        )
    )
    return (
        runs_df.filter("NOT at_edge")
        .drop("at_edge")
        .unionByName(_merge_boundary_runs(runs_df.filter("at_edge")))
    )


def change_mask(values: np.ndarray) -> np.ndarray:
    """Flag the first value and each value that differs from its predecessor. Values must be non-negative."""
    return np.diff(values, prepend=-1) != 0


def _find_runs_in_batch(
    batch: pa.RecordBatch, words: tuple[PackedWord, ...]
) -> pa.RecordBatch:
    scores_by_metric = unpack_score_matrix(batch, words).T
    metric_idx, row_idx = np.nonzero(scores_by_metric)
    scores = scores_by_metric[metric_idx, row_idx]
    row_country_ids = batch["country"].dictionary_encode().indices.to_numpy()
    country_ids = row_country_ids[row_idx]
    is_series_start = change_mask(metric_idx) | change_mask(country_ids)
    run_starts = np.flatnonzero(is_series_start | change_mask(scores))
    is_first = is_series_start[run_starts]
    is_last = np.roll(is_first, -1)
    # Only the first country can have rows in an earlier batch, and only the last can have rows in a later one.
    is_boundary = (is_first & (country_ids[run_starts] == row_country_ids[0])) | (
        is_last & (country_ids[run_starts] == row_country_ids[-1])
    )
    return pa.record_batch(
        {
            "country": batch["country"].take(row_idx[run_starts]),
            "metric_no": metric_idx[run_starts].astype(np.int32),
            "valid_from": batch["report_date"].take(row_idx[run_starts]),
            "valid_to": batch["report_date"].take(
                pa.array(np.roll(row_idx[run_starts], -1), mask=is_last)
            ),
            "score": scores[run_starts],
            "previous_score": pa.array(np.roll(scores[run_starts], 1), mask=is_first),
            "ratings": np.diff(run_starts, append=len(scores)),
            "at_edge": is_boundary,
        }
    )


def _merge_boundary_runs(boundary_runs_df: DataFrame) -> DataFrame:
    """Link adjacent runs across batches and merge equal scores. A batch adds at most two runs per series."""
    series_window = Window.partitionBy("country", "metric_no").orderBy("valid_from")
    linked_df = boundary_runs_df.withColumns(
        {
            "previous_score": F.coalesce(
                "previous_score", F.lag("score").over(series_window)
            ),
            "valid_to": F.coalesce(
                "valid_to", F.lead("valid_from").over(series_window)
            ),
        }
    )
    run_no = F.count_if(~F.col("score").eqNullSafe(F.col("previous_score"))).over(
        series_window
    )
    merged_df = (
        linked_df.withColumn("run_no", run_no)
        .groupBy("country", "metric_no", "run_no", "score")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.min_by("previous_score", "valid_from").alias("previous_score"),
            F.sum("ratings").alias("ratings"),
        )
    )
    return merged_df.drop("run_no")
