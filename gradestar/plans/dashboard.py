"""Dashboard aggregates over the full report history.

All of them derive from sums, counts and maxima, so they are computed from *totals*: partial aggregates with
``ratings``, ``score_sum`` and ``max_score``. Totals come either directly from packed reports, which avoids
materializing the dashboard view, or from a published view through :func:`view_to_totals`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradestar.functions.grades import COMPLIANCE, FAMILIES
from gradestar.operators.packed import PackedScores
from gradestar.operators.ranking import rank_by_score, top_k
from gradestar.plans.cleaning import read_scores, score_sheet
from gradestar.plans.continents import (
    count_continent_copies,
    join_continent_lookup,
    read_lookup,
)
from gradestar.sinks.store import TableStore
from gradestar.sources.tables import read_rating_sheet


def view_to_totals(view_df: DataFrame) -> DataFrame:
    """Convert each dashboard view row to a totals row for a single rating."""
    score = F.col("score_numeric")
    return view_df.withColumns(
        {"ratings": F.lit(1), "score_sum": score, "max_score": score}
    )


def sum_totals_exprs() -> list[Column]:
    """Return aggregate expressions that sum ``ratings`` and ``score_sum``."""
    return [F.sum("ratings").alias("ratings"), F.sum("score_sum").alias("score_sum")]


def mean_score() -> Column:
    """Return an aggregate expression that computes the mean score from totals."""
    return F.sum("score_sum") / F.sum("ratings")


def aggregate_continent_totals(
    scores: PackedScores, lookup: DataFrame, *period_cols: Column
) -> DataFrame:
    """Compute the view's totals per country, continent, type and period, weighted by the lookup's fan-out.

    Aggregating before the join reduces each country to a few rows, regardless of its report count.
    """
    totals_df = (
        scores.totals()
        .groupBy("country", "type", *period_cols)
        .agg(*sum_totals_exprs())
    )
    copies = F.coalesce("copies", F.lit(1))
    weighted_cols = {name: F.col(name) * copies for name in ("ratings", "score_sum")}
    return (
        join_continent_lookup(totals_df, count_continent_copies(lookup))
        .withColumns(weighted_cols)
        .drop("copies")
    )


def avg_score(totals_df: DataFrame, group_col: str = "country") -> DataFrame:
    """Return the mean score of each group as ``score_moyen``."""
    return totals_df.groupBy(group_col).agg(mean_score().alias("score_moyen"))


def max_score(totals_df: DataFrame, group_col: str = "country") -> DataFrame:
    """Return the maximum score of each group."""
    return totals_df.groupBy(group_col).agg(F.max("max_score").alias("max_score"))


def avg_score_for_type(totals_df: DataFrame, metric_type: str) -> DataFrame:
    """Return one row with the rating count and mean score for ``metric_type``, even if it has no ratings."""
    return totals_df.filter(F.col("type") == metric_type).agg(
        F.lit(metric_type).alias("type"),
        F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings"),
        mean_score().alias("avg_score"),
    )


def build_summary_cube(yearly_totals_df: DataFrame) -> DataFrame:
    """Aggregate totals over every grouping set of continent, year and type.

    ``rolled_up`` is the grouping ID (bits 4, 2 and 1 respectively), which distinguishes subtotals from null continents.
    """
    dimensions = ["continent", "report_year", "type"]
    cube_df = yearly_totals_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("ratings").alias("ratings"),
        F.count_distinct("country").alias("countries"),
        mean_score().alias("avg_score"),
    )
    return cube_df.select("rolled_up", *dimensions, "ratings", "countries", "avg_score")


def compute_yearly_trend(yearly_totals_df: DataFrame) -> DataFrame:
    """Compute yearly means per continent and type. The year-over-year change is null if the prior year has no ratings."""
    yearly_df = yearly_totals_df.groupBy("continent", "type", "report_year").agg(
        F.sum("ratings").alias("ratings"), mean_score().alias("avg_score")
    )
    prior_year_window = (
        Window.partitionBy("continent", "type")
        .orderBy("report_year")
        .rangeBetween(-1, -1)
    )
    return yearly_df.withColumn(
        "yearly_change", F.col("avg_score") - F.max("avg_score").over(prior_year_window)
    )


def avg_score_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by mean score across all dates and both metric types, highest first."""
    # Skip the lookup: it duplicates all of a country's rows equally, so it can't change the mean.
    return rank_by_score(
        avg_score(read_scores(spark, data_dir).totals()), "score_moyen", "country"
    )


def top_countries_by_max_score(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` countries by maximum score. Ties are common and are broken by country name."""
    return top_k(
        max_score(read_scores(spark, data_dir).totals()), "max_score", k, "country"
    )


def avg_compliance_score(
    spark: SparkSession, data_dir: str, metric_type: str = COMPLIANCE.type
) -> DataFrame:
    """Compute the headline KPI: the mean score for one metric type, weighted as in the dashboard view."""
    # Selecting only the requested family lets the scan prune the other family's columns.
    families = [family for family in FAMILIES if family.type == metric_type] or FAMILIES
    scores = score_sheet(read_rating_sheet(spark, data_dir), families=families)
    return avg_score_for_type(
        aggregate_continent_totals(scores, read_lookup(spark, data_dir)), metric_type
    )


def dashboard_summary_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``dashboard_summary``: ratings, countries and mean by continent, year and type, with subtotals."""
    return TableStore(spark, output_dir).publish(
        "dashboard_summary", build_summary_cube(_read_yearly_totals(spark, data_dir))
    )


def continent_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score and its year-over-year change per continent, type and report year."""
    return compute_yearly_trend(_read_yearly_totals(spark, data_dir))


def _read_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    report_year = F.year("report_date").alias("report_year")
    return aggregate_continent_totals(
        read_scores(spark, data_dir), read_lookup(spark, data_dir), report_year
    )
