"""K-means clustering of countries by score profile.

Lloyd's algorithm is initialized from equal-sized tiers of the total score, which MLlib's ``KMeans`` doesn't
support. This makes the result independent of seeds and partitioning. Since no iteration increases the
squared error, the result is also never worse than simply ranking the countries into tiers.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.expressions import create_small_df
from gradestar.models.profiles import Profiles, fill_missing_scores, read_profiles
from gradestar.operators.matrices import dot, sum_over_batches, to_matrix
from gradestar.operators.ordering import assign_row_numbers
from gradestar.sinks.store import TableStore

# Stop iterating once at most this fraction of countries would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.015


@dataclass(frozen=True)
class Clustering:
    """K-means state. Profiles are assigned to the nearest of ``anchors``; ``centres`` are the resulting means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


def fit_clusters(profiles: Profiles, k: int) -> Clustering:
    """Fit ``k`` non-empty clusters, or one per distinct profile if there are fewer. Each iteration is one pass."""
    initial_centres = _compute_tier_centres(profiles, k)
    if not len(initial_centres):
        return Clustering(initial_centres, initial_centres, np.zeros(0))
    current, _ = _reassign_clusters(profiles, initial_centres, initial_centres)
    while True:
        if (
            len(current.centres) < k
            and (outlier := _find_farthest_profile(profiles, current)) is not None
        ):
            current, _ = _reassign_clusters(
                profiles, np.vstack([current.centres, outlier]), current.anchors
            )
            continue
        updated, num_reassigned = _reassign_clusters(
            profiles, current.centres, current.anchors
        )
        if num_reassigned <= CONVERGENCE_THRESHOLD * current.sizes.sum():
            return current
        current = updated


def assign_clusters(profiles: Profiles, clustering: Clustering) -> DataFrame:
    """Add each country's ``cluster_no`` and its ``distance`` from that cluster's centre."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["profile"])
            cluster_ids = _find_nearest_anchor(points, clustering.anchors)
            distances = np.linalg.norm(points - clustering.centres[cluster_ids], axis=1)
            labelled_batch = batch.append_column(
                "cluster_no", pa.array(cluster_ids, pa.int32())
            )
            yield labelled_batch.append_column("distance", pa.array(distances))

    points_df = profiles.rows.select("country", fill_missing_scores().alias("profile"))
    return points_df.mapInArrow(
        assign_batches,
        "country string, profile array<double>, cluster_no int, distance double",
    )


def country_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 6
) -> DataFrame:
    """Cluster the rated countries by their grades and publish the centres and sizes as ``cluster_centres``."""
    profiles = read_profiles(spark, data_dir)
    clustering = fit_clusters(profiles, k)
    centre_rows = [
        (cluster_id, int(size), dict(zip(profiles.codes, centre)))
        for cluster_id, (size, centre) in enumerate(
            zip(clustering.sizes, clustering.centres)
        )
    ]
    schema = "cluster_no int, countries bigint, centre map<string, double>"
    TableStore(spark, output_dir).publish(
        "cluster_centres", create_small_df(spark, centre_rows, schema)
    )
    return assign_clusters(profiles, clustering).drop("profile")


def _compute_tier_centres(profiles: Profiles, k: int) -> np.ndarray:
    num_metrics = len(profiles.metrics)
    totals_df = profiles.rows.withColumn(
        "total", dot(fill_missing_scores(), np.ones(num_metrics))
    )
    ranked_df = assign_row_numbers(totals_df, ["total", "country"], "rank", start=0)
    tier = F.expr(f"double({k} * rank DIV {max(ranked_df.count(), 1)})")
    sums = sum_over_batches(
        ranked_df,
        F.array_append(fill_missing_scores(), tier),
        lambda rows: _group_sums(rows[:, :-1], rows[:, -1], k),
    ).reshape(-1, num_metrics + 1)
    sums = sums[sums[:, -1] > 0]
    return sums[:, :-1] / sums[:, -1:]


def _reassign_clusters(
    profiles: Profiles, anchors: np.ndarray, prev_anchors: np.ndarray
) -> tuple[Clustering, float]:
    """Assign profiles to the nearest of ``anchors``, drop empty clusters and count the reassigned profiles."""

    def summarize_batch(points: np.ndarray) -> np.ndarray:
        cluster_ids = _find_nearest_anchor(points, anchors)
        num_reassigned = np.sum(
            cluster_ids != _find_nearest_anchor(points, prev_anchors)
        )
        return np.append(_group_sums(points, cluster_ids, len(anchors)), num_reassigned)

    summary = sum_over_batches(profiles.rows, fill_missing_scores(), summarize_batch)
    sums = summary[:-1].reshape(len(anchors), -1)
    non_empty = sums[:, -1] > 0
    return (
        Clustering(
            anchors[non_empty],
            sums[non_empty, :-1] / sums[non_empty, -1:],
            sums[non_empty, -1],
        ),
        summary[-1],
    )


def _find_farthest_profile(
    profiles: Profiles, clustering: Clustering
) -> list[float] | None:
    """Return the profile farthest from its nearest centre, or None if every profile equals a centre."""
    distances_df = assign_clusters(
        profiles, replace(clustering, anchors=clustering.centres)
    )
    farthest = distances_df.orderBy(F.desc("distance"), "country").first()
    return farthest.profile if farthest.distance > 0 else None


def _find_nearest_anchor(points: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return np.argmin(
        [((points - anchor) ** 2).sum(axis=1) for anchor in anchors], axis=0
    )


def _group_sums(
    points: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return one row per group: the sum of its points followed by their count."""
    membership = (group_ids == np.arange(num_groups)[:, None]).astype(float)
    return np.column_stack([membership @ points, membership.sum(axis=1)])
