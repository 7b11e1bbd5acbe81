"""Tall-and-skinny linear algebra: executors compute matrix products, and only small fixed-size sums are collected."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradestar.functions.expressions import nested_literal


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float matrix."""
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def sum_over_batches(
    df: DataFrame, vector: Column, summarize: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``summarize(matrix)`` over all batches. Return a flattened array, which is empty if ``df`` is empty."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            summarize(to_matrix(batch[0])).ravel() for batch in batches if len(batch)
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"index": np.arange(len(total)), "value": total.astype(float)}
            )

    partial_sums = df.select(vector.alias("vector")).mapInArrow(
        sum_partition, "index bigint, value double"
    )
    return np.array(
        [
            value
            for _, value in sorted(partial_sums.groupBy("index").sum("value").collect())
        ]
    )


@dataclass(frozen=True)
class Moments:
    """The mean and the population covariance of a set of vectors."""

    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, vector: Column) -> Moments | None:
    """Compute the mean and covariance in a single pass. Return None if ``df`` is empty."""

    def compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), matrix])
        return augmented.T @ augmented

    sums = sum_over_batches(df, vector, compute_gram_matrix)
    if not len(sums):
        return None
    means = sums.reshape(math.isqrt(len(sums)), -1) / sums[0]
    return Moments(means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]))


def dot(vector: Column, weights: np.ndarray) -> Column:
    """Return the dot product of an array column and ``weights``."""
    terms = F.zip_with(
        vector,
        nested_literal(weights.tolist(), "array<double>"),
        lambda value, weight: value * weight,
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
