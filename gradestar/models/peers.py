"""Find benchmark peers by nearest-neighbour search over country grades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.models.profiles import Profiles, fill_missing_scores, read_profiles
from gradestar.operators.neighbours import find_nearest_neighbours


def find_peers(profiles: Profiles, k: int) -> DataFrame:
    """Return each country's ``k`` approximate nearest neighbours with their exact Euclidean distances."""
    # Double the scores so that the neutral score is also an integer.
    scaled_scores = F.transform(
        fill_missing_scores(), lambda score: (score * 2).cast("tinyint")
    )
    points_df = profiles.rows.select(
        F.col("country").alias("name"), scaled_scores.alias("vector")
    )
    peers_df = find_nearest_neighbours(points_df, k).withColumn(
        "distance", F.col("distance") / 2
    )
    return peers_df.withColumnsRenamed({"name": "country", "neighbour": "peer"})


def peer_countries(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each rated country, return the ``k`` other countries with the most similar current grades."""
    return find_peers(read_profiles(spark, data_dir), k)
