"""Track grade changes over time.

Reports with the same country and date are merged into one assessment. For each metric, the last sheet
row that grades it (highest ``row_ord``) takes precedence.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradestar.functions.digits import digits_at_least, nonzero_digits, mask_out_digits
from gradestar.functions.grades import PASSING_SCORE
from gradestar.operators.packed import PackedScores
from gradestar.operators.runs import compute_score_runs
from gradestar.plans.cleaning import read_scores
from gradestar.plans.standings import average_scores_by_type


def build_assessments(scores: PackedScores, in_order: bool = False) -> PackedScores:
    """Merge to one row per country and report date. ``in_order`` presorts for :func:`compute_score_runs`."""
    return scores.merged("country", "report_date", in_order=in_order)


def build_validity_periods(scores: PackedScores) -> DataFrame:
    """Build SCD Type 2 score history per country and metric. ``valid_to`` is exclusive, and null if current."""
    return compute_score_runs(build_assessments(scores)).select(
        "country",
        scores.metric_code(),
        "valid_from",
        "valid_to",
        F.col("score").cast("double").alias("score_numeric"),
        F.col("previous_score").cast("double"),
    )


def count_transitions(scores: PackedScores) -> DataFrame:
    """Count score transitions between consecutive assessments per metric, including unchanged scores."""
    # Each run contributes one transition from the previous score and one self-transition per additional rating.
    transitions = F.stack(
        F.lit(2), "previous_score", F.lit(1).cast("long"), "score", F.col("ratings") - 1
    )
    counts_df = (
        compute_score_runs(build_assessments(scores))
        .select(
            scores.metric_code(),
            F.col("score").alias("to_score"),
            transitions.alias("from_score", "times"),
        )
        .filter(F.col("from_score").isNotNull() & (F.col("times") > 0))
        .groupBy("metric_code", "from_score", "to_score")
        .agg(F.sum("times").alias("transitions"))
    )
    from_score_window = Window.partitionBy("metric_code", "from_score")
    return counts_df.withColumn(
        "share", F.col("transitions") / F.sum("transitions").over(from_score_window)
    )


def compute_recovery_times(scores: PackedScores) -> DataFrame:
    """Return each metric's count of periods below the passing score, recoveries and exact median recovery time."""
    assessments = build_assessments(scores, in_order=True)
    # Encode deficient scores as 1 and passing scores as 2, so that a deficiency period is a run of 1s.
    status_cols = {
        name: F.expr(f"{nonzero_digits(name)} + {digits_at_least(name, PASSING_SCORE)}")
        for name in assessments.word_names
    }
    deficient_runs_df = compute_score_runs(
        assessments.with_rows(assessments.rows.withColumns(status_cols))
    ).filter(F.col("score") == 1)
    # Compute the median from a histogram of durations, whose size is bounded by the date range.
    histogram_df = deficient_runs_df.groupBy(
        scores.metric_code(), F.datediff("valid_to", "valid_from").alias("days")
    ).count()
    return histogram_df.groupBy("metric_code").agg(
        F.sum("count").alias("spells"),
        F.sum(F.when(F.col("days").isNotNull(), F.col("count")).otherwise(0)).alias(
            "recovered"
        ),
        F.percentile("days", 0.5, F.col("count")).alias("median_days"),
    )


def compute_yearly_standings(scores: PackedScores) -> DataFrame:
    """Compute each country's year-end averages, from its first rated year to the last year in the data."""
    scores_with_year = scores.with_rows(
        scores.rows.withColumn("year", F.year("report_date"))
    )
    yearly_scores = scores_with_year.merged("country", "year").checkpoint()
    max_year = yearly_scores.rows.agg(F.max("year")).scalar()
    # Each country now has at most one row per calendar year, so window partitions are small.
    cumulative_window = (
        Window.partitionBy("country")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_year = F.lead("year").over(Window.partitionBy("country").orderBy("year"))
    merge_lambda_sql = f"(older, newer) -> newer | {mask_out_digits('older', 'newer')}"
    standings_df = (
        yearly_scores.rows.withColumns(
            {
                name: F.collect_list(name).over(cumulative_window)
                for name in yearly_scores.word_names
            }
        )
        .withColumn("next_year", next_year)
        .select(
            "country",
            *(
                F.expr(f"aggregate({name}, 0L, {merge_lambda_sql})").alias(name)
                for name in yearly_scores.word_names
            ),
            F.sequence("year", F.coalesce(F.col("next_year") - 1, max_year)).alias(
                "report_year"
            ),
        )
    )
    averages_df = average_scores_by_type(
        yearly_scores.with_rows(standings_df)
    ).withColumn("report_year", F.explode("report_year"))
    return averages_df.select(
        "country", "type", "report_year", "metrics_rated", "avg_score"
    )


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grade validity periods for point-in-time lookups and for identifying upgrades and downgrades."""
    return build_validity_periods(read_scores(spark, data_dir))


def year_end_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's year-end standings, forward-filling grades through years without a report."""
    return compute_yearly_standings(read_scores(spark, data_dir))


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's transition matrix: how often a reassessment moves from one score to another."""
    return count_transitions(read_scores(spark, data_dir))


def deficiency_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery count and median recovery time for deficient grades, per metric."""
    return compute_recovery_times(read_scores(spark, data_dir))
