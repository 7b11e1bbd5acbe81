"""Feature vectors of each country's current scores, used as model input."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.grades import MetricFamily, Metric
from gradestar.operators.packed import PackedScores
from gradestar.plans.standings import read_standings
from gradestar.scratch import checkpoint

# Midpoint of the scale, used to fill missing scores when a model needs a complete vector.
NEUTRAL_SCORE = 2.5


@dataclass(frozen=True)
class Profiles:
    """One row per rated ``country`` with ``scores``, an array in the order of ``metrics``; 0 means unrated."""

    rows: DataFrame
    metrics: list[Metric]

    @classmethod
    def of(cls, standings: PackedScores) -> "Profiles":
        """Build profiles from ``standings``, checkpointed because models read them for both fitting and scoring."""
        scores = standings.score_array().cast("array<tinyint>").alias("scores")
        return cls(
            checkpoint(standings.rows.select("country", scores)), standings.metrics
        )

    @property
    def codes(self) -> list[str]:
        return [metric.code for metric in self.metrics]

    def scores_of(self, family: MetricFamily) -> Column:
        """Return the slice of ``scores`` for one metric family."""
        positions = [
            position
            for position, metric in enumerate(self.metrics, 1)
            if metric.family == family
        ]
        return F.slice("scores", min(positions, default=1), len(positions))


def read_profiles(spark: SparkSession, data_dir: str) -> Profiles:
    return Profiles.of(read_standings(spark, data_dir))


def fill_missing_scores(scores: Column | str = "scores") -> Column:
    """Replace missing scores with :data:`NEUTRAL_SCORE`."""
    return F.transform(
        scores, lambda score: F.when(score > 0, score).otherwise(NEUTRAL_SCORE)
    )


def count_rated_scores(scores: Column | str = "scores") -> Column:
    return F.array_size(F.filter(scores, lambda score: score > 0)).cast("long")


def mean_rated_score(scores: Column | str = "scores") -> Column:
    """Return the mean of the non-missing scores, or null if there are none."""
    return F.try_divide(
        F.aggregate(scores, F.lit(0.0), lambda total, score: total + score),
        count_rated_scores(scores),
    )
