"""Approximate nearest neighbour search that scales linearly with the number of points.

Points are sorted along Z-order curves over their principal components, which largely preserves locality. Each
ordering is split into equal-sized blocks, so dense clusters can't overload a task, and a point's candidates
are its nearest neighbours in each of its blocks. Curves are shifted and rotated relative to each other, so
neighbours separated on one curve share a block on another. Curves are added until the result passes a recall
check against an exact search; a result that fails the check is never returned.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradestar.operators.matrices import Moments, compute_moments, to_matrix
from gradestar.operators.ordering import assign_row_numbers
from gradestar.operators.ranking import top_k_per_group
from gradestar.operators.spreading import task_count
from gradestar.scratch import checkpoint

_CURVE_AXES = 5
_BITS_PER_AXIS = 11
_BLOCK_SIZE = 1024

# Number of curves added in each pass.
_CURVES_PER_PASS = (3, 3, 6, 12, 24, 48, 96, 192)

# Recall check: this fraction of a sample's neighbours must be within the tolerance factor of the true k-th distance.
_SAMPLE_SIZE = 512
_AUDIT_MIN_RECALL = 0.95
_AUDIT_DISTANCE_TOLERANCE = 1.1

# Number of distance matrix rows a task holds in memory at a time.
_STRIP_SIZE = 256

_PAIRS_SCHEMA = "name string, neighbour string, distance double"


class SearchFailedError(RuntimeError):
    """Raised when the points have too little structure for the search to reach the minimum recall."""


def find_nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` rows per ``name`` with the rank (``place``), ``neighbour`` and exact Euclidean ``distance``.

    ``points`` must have a unique string ``name`` and an integer-valued ``vector``. It is read several times.
    """
    points = points.select("name", "vector")
    num_points = points.count()
    if num_points < 2:
        return points.sparkSession.createDataFrame(
            [], "name string, place bigint, neighbour string, distance double"
        )
    moments = compute_moments(points, F.col("vector"))
    neighbours = None
    for pass_no, num_curves in enumerate(_CURVES_PER_PASS):
        candidates = _generate_candidates(
            points, num_points, _build_curves(moments, pass_no, num_curves), k
        )
        neighbours = checkpoint(
            _select_top_k_neighbours(
                (
                    candidates
                    if neighbours is None
                    else candidates.union(neighbours.drop("place"))
                ),
                k,
            )
        )
        # Draw a new sample for each pass so that sampling error doesn't carry over between passes.
        sample = (
            points.orderBy(F.xxhash64("name", F.lit(pass_no)), "name")
            .limit(_SAMPLE_SIZE)
            .toArrow()
        )
        if (
            recall := _estimate_recall(neighbours, points, sample, k)
        ) >= _AUDIT_MIN_RECALL:
            return neighbours.select("name", "place", "neighbour", "distance")
    raise SearchFailedError(
        f"after {sum(_CURVES_PER_PASS)} curves, only {recall:.0%} of neighbours are near enough"
    )


def _select_top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.repartition("name").distinct()
    return top_k_per_group(
        deduplicated, ["name"], [F.asc("distance"), F.asc("neighbour")], k
    )


def _build_curves(
    moments: Moments, pass_no: int, num_curves: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each curve's axes and shift, using the top principal components in pass 0 and random mixtures after."""
    rng = np.random.default_rng(pass_no)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
    # Scale the points to fill about half of the unit cube. Coordinates wrap around at its edges.
    scale = 12 * math.sqrt(max(eigenvalues[-1], 1))
    principal_axes = eigenvectors[:, ::-1][:, :_CURVE_AXES]
    random_axes = (
        np.linalg.qr(moments.covariance @ rng.normal(size=principal_axes.shape)).Q
        for _ in range(num_curves)
    )
    return [
        (axes / scale, rng.random(principal_axes.shape[1]))
        for axes in (random_axes if pass_no else [principal_axes] * num_curves)
    ]


def _generate_candidates(
    points: DataFrame,
    num_points: int,
    curves: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> DataFrame:
    def add_z_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            for curve_id, (axes, shift) in enumerate(curves):
                yield batch.append_column(
                    "spot", pa.array(_z_order((vectors @ axes + shift) % 1, curve_id))
                )

    def search_block(block: pa.Table) -> pa.Table:
        return _brute_force_knn(block, block, k)

    indexed = points.mapInArrow(add_z_values, f"{points.schema.toDDL()}, spot bigint")
    # Each curve contains every point once, so blocks of this exact size never span two curves.
    block_id = F.expr(
        f"CAST(number AS DECIMAL(20)) * {math.ceil(num_points / _BLOCK_SIZE)} DIV {num_points}"
    )
    blocks = assign_row_numbers(
        indexed, ["spot", "name"], "number", start=0
    ).withColumn("block", block_id)
    return (
        blocks.repartition(task_count(blocks), "block")
        .groupBy("block")
        .applyInArrow(search_block, _PAIRS_SCHEMA)
    )


def _z_order(unit_coords: np.ndarray, curve_id: int) -> np.ndarray:
    """Compute Z-order values by interleaving the coordinate bits, prefixed with the curve id."""
    cells = (unit_coords * (1 << _BITS_PER_AXIS)).astype(np.int64)
    z_values = np.full(len(cells), curve_id, np.int64)
    for bit in reversed(range(_BITS_PER_AXIS)):
        for axis in cells.T:
            z_values = z_values << 1 | (axis >> bit & 1)
    return z_values


def _brute_force_knn(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find each query's ``k`` nearest candidates, excluding self-matches and breaking ties by name."""
    candidates = candidates.sort_by("name")
    query_vectors = to_matrix(queries["vector"])
    candidate_vectors = to_matrix(candidates["vector"])
    num_candidates = len(candidate_vectors)
    top_n = min(k + 1, len(candidate_vectors))
    # Ranking candidates by |a - b|^2 is equivalent to ranking by |b|^2 - 2ab. This is an integer, so scaling it
    # by the candidate count leaves room to add the index as a tie-breaker.
    norms = (candidate_vectors**2).sum(axis=1) * num_candidates + np.arange(
        num_candidates
    )
    chunks = np.array_split(query_vectors, math.ceil(len(query_vectors) / _STRIP_SIZE))
    sort_keys = (
        norms - (2 * num_candidates * chunk) @ candidate_vectors.T for chunk in chunks
    )
    neighbour_indices = np.concatenate(
        [
            np.argpartition(chunk_keys, top_n - 1)[:, :top_n].ravel()
            for chunk_keys in sort_keys
        ]
    )
    query_indices = np.repeat(np.arange(len(query_vectors)), top_n)
    pairs = pa.table(
        {
            "name": queries["name"].take(query_indices),
            "neighbour": candidates["name"].take(neighbour_indices),
            "distance": np.linalg.norm(
                query_vectors[query_indices] - candidate_vectors[neighbour_indices],
                axis=1,
            ),
        }
    )
    return pairs.filter(pc.not_equal(pairs["name"], pairs["neighbour"]))


def _estimate_recall(
    neighbours: DataFrame, points: DataFrame, sample: pa.Table, k: int
) -> float:
    """Return the fraction of the fixed-size sample's neighbours within tolerance of a single-pass exact search."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _brute_force_knn(sample, pa.table(batch), k).to_batches()

    exact_neighbours = top_k_per_group(
        points.mapInArrow(search_partition, _PAIRS_SCHEMA),
        ["name"],
        [F.asc("distance")],
        k,
    )
    thresholds = exact_neighbours.groupBy("name").agg(
        (F.max("distance") * _AUDIT_DISTANCE_TOLERANCE).alias("limit")
    )
    within_tolerance = (F.col("distance") <= F.col("limit")).cast("int")
    return (
        neighbours.join(F.broadcast(thresholds), "name")
        .agg(F.avg(within_tolerance))
        .first()[0]
    )
