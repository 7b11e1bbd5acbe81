"""Correlations between compliance metrics and effectiveness outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.grades import COMPLIANCE, EFFECTIVENESS
from gradestar.operators.packed import PackedScores
from gradestar.plans.standings import read_standings


def compute_family_correlations(standings: PackedScores) -> DataFrame:
    """Compute the Pearson correlation of each compliance/effectiveness metric pair over countries rated on both.

    Each country's row is unpivoted once per family and partially aggregated within its task, avoiding a join.
    The sums are exact integers, so a constant score yields null and zero covariance yields exactly 0.
    """
    df = standings.rows
    for family, prefix in ((COMPLIANCE, "tc"), (EFFECTIVENESS, "eff")):
        ratings_df = standings.with_rows(df).unpivot(family)
        family_cols = {
            f"{prefix}_metric": F.col("metric_code"),
            prefix: F.col("score_numeric").cast("long"),
        }
        df = ratings_df.withColumns(family_cols).drop(
            "metric_no", "metric_code", "type", "score_numeric"
        )

    def comoment(x: str, y: str) -> Column:
        sum_x, sum_y, sum_xy = (
            F.sum(term).cast("decimal(19)") for term in (x, y, F.col(x) * F.col(y))
        )
        return (F.count("*") * sum_xy - sum_x * sum_y).cast("double")

    correlation = F.try_divide(
        comoment("tc", "eff"), F.sqrt(comoment("tc", "tc") * comoment("eff", "eff"))
    )
    by_metric_pair = df.groupBy("tc_metric", "eff_metric")
    return by_metric_pair.agg(
        F.count("*").alias("countries"), correlation.alias("correlation")
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each compliance metric with each effectiveness outcome, using countries' current grades."""
    return compute_family_correlations(read_standings(spark, data_dir))
