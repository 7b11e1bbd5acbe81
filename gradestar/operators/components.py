"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of a component's size, not with its diameter, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradestar.operators.joins import skew_safe_join
from gradestar.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum id in its ``component``, omitting the minimum nodes themselves.

    ``edges`` must have integer columns ``high`` and ``low``, with ``high > low``.
    """
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _find_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if it has one."""
    joined = skew_safe_join(
        edges, _find_min_neighbours(edges, "low"), ["low"], "left", salt_by=["high"]
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges, "high"), "high", "left")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()
