"""Current country ratings and rankings.

A follow-up report regrades only a few metrics, so a country's current grade on a metric comes from the
latest report that grades it. Ties on report date are resolved in favor of the later row in the sheet.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradestar.functions.grades import COMPLIANCE, EFFECTIVENESS, PASSING_SCORE, SCORES
from gradestar.operators.joins import skew_safe_join
from gradestar.operators.packed import PackedScores
from gradestar.operators.ranking import top_k_per_group
from gradestar.plans.cleaning import read_scores
from gradestar.plans.continents import read_lookup, with_continents
from gradestar.scratch import checkpoint


def read_standings(spark: SparkSession, data_dir: str) -> PackedScores:
    """Return one row per rated country with its latest score for each metric."""
    return read_scores(spark, data_dir).merged("country")


def average_scores_by_type(current_scores: PackedScores) -> DataFrame:
    """Compute each row's ``avg_score`` and ``metrics_rated`` for every metric type it has scores for."""
    totals = current_scores.totals().withColumn(
        "avg_score", F.col("score_sum") / F.col("ratings")
    )
    return totals.withColumnRenamed("ratings", "metrics_rated").drop(
        "score_sum", "max_score"
    )


def compute_grade_distribution(current_scores: PackedScores) -> DataFrame:
    """For each metric, compute the number of countries at each score and the pass rate."""
    score = F.col("score_numeric")
    return (
        current_scores.unpivot()
        .groupBy("metric_code", "type")
        .agg(
            *(F.count_if(score == value).alias(f"at_{value}") for value in SCORES),
            F.count("*").alias("countries"),
            (F.count_if(score >= PASSING_SCORE) / F.count("*")).alias("passing_share"),
        )
    )


def find_weakest_metrics(
    current_scores: PackedScores, lookup: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` metrics with the lowest average country score per continent and type."""
    ratings = current_scores.with_rows(
        with_continents(current_scores.rows, lookup)
    ).unpivot()
    metric_averages = ratings.groupBy("continent", "type", "metric_code").agg(
        F.count("*").alias("countries"), F.avg("score_numeric").alias("avg_score")
    )
    weakest = top_k_per_group(
        metric_averages,
        ["continent", "type"],
        [F.asc("avg_score"), F.asc("metric_code")],
        k,
    )
    return weakest.select(
        "continent", "type", "place", "metric_code", "countries", "avg_score"
    )


def rank_in_continent(current_scores: PackedScores, lookup: DataFrame) -> DataFrame:
    """Rank countries within their continent and type; equal averages share a rank.

    One continent can contain most countries, so the window runs over distinct averages to avoid skew. The
    averages are ratios of small integers, so there are at most a few thousand distinct values.
    """
    country_averages = checkpoint(
        with_continents(average_scores_by_type(current_scores), lookup)
    )
    group_window = Window.partitionBy("continent", "type")
    preceding_window = group_window.orderBy(F.desc("avg_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    join_key = F.struct("continent", "type", "avg_score").alias("level")
    score_ranks = (
        country_averages.groupBy("continent", "type", "avg_score")
        .count()
        .select(
            join_key,
            (F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1).alias(
                "place"
            ),
            F.sum("count").over(group_window).alias("peers"),
            (
                F.sum(F.col("avg_score") * F.col("count")).over(group_window)
                / F.sum("count").over(group_window)
            ).alias("continent_avg"),
        )
    )
    # Struct comparison treats null fields as equal, so countries with a null continent still match in the join.
    ranked = skew_safe_join(
        country_averages.select("*", join_key),
        score_ranks,
        ["level"],
        "left",
        salt_by=["country"],
    )
    return ranked.select(
        "continent", "type", "country", "avg_score", "place", "peers", "continent_avg"
    )


def build_scorecard(scores: PackedScores) -> DataFrame:
    """Build one summary row per country, including countries whose reports have no valid grade."""
    scores = scores.checkpoint()
    report_stats = scores.rows.groupBy("country").agg(
        F.count("*").alias("reports"), F.max("report_date").alias("last_report_date")
    )
    score = F.col("score_numeric")
    score_stats = (
        scores.merged("country")
        .unpivot()
        .groupBy("country")
        .agg(
            F.avg(F.when(F.col("type") == COMPLIANCE.type, score)).alias("tc_avg"),
            F.avg(F.when(F.col("type") == EFFECTIVENESS.type, score)).alias("eff_avg"),
            F.count("*").alias("metrics_rated"),
            F.count_if(score < PASSING_SCORE).alias("deficient"),
        )
    )
    scorecard = report_stats.join(score_stats, "country", "left").fillna(
        0, ["metrics_rated", "deficient"]
    )
    gap = (F.col("tc_avg") - F.col("eff_avg")).alias("gap")
    return scorecard.select(
        *report_stats.columns, "tc_avg", "eff_avg", gap, "metrics_rated", "deficient"
    )


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest grade per country and metric, with its source report."""
    ratings = read_scores(spark, data_dir).latest("country").unpivot()
    return ratings.select(
        "country", "metric_code", "type", "score_numeric", "report_date", "row_ord"
    )


def top_countries_per_type(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` countries per type by current average score, breaking ties by most metrics rated."""
    order_by = [F.desc("avg_score"), F.desc("metrics_rated"), F.asc("country")]
    top_countries = top_k_per_group(
        average_scores_by_type(read_standings(spark, data_dir)), ["type"], order_by, k
    )
    return top_countries.select(
        "type", "place", "country", "avg_score", "metrics_rated"
    )


def metric_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count countries by current grade for each metric."""
    return compute_grade_distribution(read_standings(spark, data_dir))


def weakest_metrics_by_continent(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the ``k`` metrics with the lowest current average score per continent and type."""
    return find_weakest_metrics(
        read_standings(spark, data_dir), read_lookup(spark, data_dir), k
    )


def country_rank_in_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country within its continent, separately for compliance and effectiveness."""
    return rank_in_continent(
        read_standings(spark, data_dir), read_lookup(spark, data_dir)
    )


def country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's current average per type, the gap between them and its deficient metric count."""
    return build_scorecard(read_scores(spark, data_dir))
