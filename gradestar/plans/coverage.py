"""Approximate distinct counts of the countries rated on each metric, over any range of years.

Yearly distinct counts are not additive. HyperLogLog sketches are mergeable, so a query over any
period reads a few stored rows instead of scanning the ratings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.operators.packed import PackedScores
from gradestar.plans.cleaning import read_scores
from gradestar.sinks.store import TableStore

# A sketch has 2^14 registers, which gives a standard error of 0.8%.
SKETCH_PRECISION = 14


def coverage_sketches(scores: PackedScores) -> DataFrame:
    """Compute the exact ``ratings`` count and a ``sketch`` of rated countries per metric and report year."""
    # Hash the country because sketches ignore empty strings, which count as a valid country here.
    reports_df = scores.rows.withColumn("country", F.xxhash64("country"))
    summaries_sql = ", ".join(
        f"struct(count_if({score_expr} > 0) AS ratings,"
        f" hll_sketch_agg(if({score_expr} > 0, country, NULL), {SKETCH_PRECISION}) AS sketch)"
        for score_expr in scores.score_expressions()
    )
    yearly_df = reports_df.groupBy(F.year("report_date").alias("report_year")).agg(
        F.posexplode(F.expr(f"array({summaries_sql})")).alias("metric_no", "summary")
    )
    return yearly_df.select(scores.metric_code(), "report_year", "summary.*").filter(
        F.col("ratings") > 0
    )


def merge_yearly_sketches(sketches_df: DataFrame) -> DataFrame:
    """Return each metric's rating count and estimated country count across all years in ``sketches_df``."""
    return sketches_df.groupBy("metric_code").agg(
        F.sum("ratings").alias("ratings"),
        _estimate_distinct_count(F.hll_union_agg("sketch")).alias("countries"),
    )


def approx_country_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``coverage_sketches`` and estimate each metric's country count per year and overall (null year)."""
    scores = read_scores(spark, data_dir)
    sketches_df = TableStore(spark, output_dir).publish(
        "coverage_sketches", coverage_sketches(scores)
    )
    yearly_df = sketches_df.withColumn(
        "countries", _estimate_distinct_count(F.col("sketch"))
    ).drop("sketch")
    return yearly_df.unionByName(
        merge_yearly_sketches(sketches_df), allowMissingColumns=True
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # Self-union for determinism: an unmerged sketch's estimate depends on input order, a merged one's does not.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
