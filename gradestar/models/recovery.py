"""Forecast which deficient grades will recover to a passing score within a time horizon.

To avoid target leakage, the model is trained on a cutoff one horizon earlier, whose labels were all known
by the forecast cutoff. It is then applied to the features as of the forecast cutoff.
"""

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.digits import digits_at_least
from gradestar.functions.expressions import create_small_df
from gradestar.functions.grades import COMPLIANCE, PASSING_SCORE
from gradestar.models.linear import INTERCEPT, Weights, weights_to_dataframe
from gradestar.models.profiles import mean_rated_score
from gradestar.operators.packed import PackedScores
from gradestar.plans.cleaning import read_scores
from gradestar.scratch import checkpoint
from gradestar.sinks.store import TableStore

FEATURES = (
    "cutoff_score",
    "country_mean",
    "metric_mean",
    "is_compliance",
    "log_reports",
    "log_recent_reports",
)

# Fallback when no model can be fitted: higher scores and more reports increase the recovery probability.
BASELINE_WEIGHTS = {
    INTERCEPT: -7.0,
    "cutoff_score": 0.5,
    "country_mean": 0.8,
    "metric_mean": 0.8,
    "log_reports": 0.3,
}

_CASE_KEY = ["country", "cutoff_year"]
_REG_PARAM = 1e-3

# Probabilities are rounded to this many decimals, which also bounds the size of the ROC AUC histogram.
_DECIMALS = 4


def build_deficiency_cases(
    scores: PackedScores, cutoff_years: list[int], horizon_years: int
) -> DataFrame:
    """Return one row per ``cutoff_year`` and grade that was deficient at the start of that year.

    The :data:`FEATURES` use only reports before the cutoff. The ``recovered`` label is true if a report within
    the horizon has a passing score.
    """
    rated = scores.rated().checkpoint()
    reports = rated.with_rows(
        rated.rows.withColumn("cutoff_year", F.explode(F.lit(cutoff_years)))
    )
    prior_reports = reports.with_rows(
        reports.rows.where(F.year("report_date") < F.col("cutoff_year"))
    )
    snapshots = prior_reports.merged(*_CASE_KEY).rows.withColumn(
        "country_mean", mean_rated_score(scores.score_array())
    )
    countries = scores.with_rows(
        snapshots.join(
            _aggregate_report_activity(reports, horizon_years), _CASE_KEY, "left"
        )
    ).checkpoint()
    grades = countries.unpivot().withColumns(
        {
            "cutoff_score": F.col("score_numeric"),
            "is_compliance": (F.col("type") == COMPLIANCE.type).cast("double"),
            "recovered": F.col("passes")[F.col("metric_no")],
        }
    )
    # Small enough to broadcast: one row per metric and cutoff.
    metric_means = grades.groupBy("metric_no", "cutoff_year").agg(
        F.avg("cutoff_score").alias("metric_mean")
    )
    features_df = grades.join(F.broadcast(metric_means), ["metric_no", "cutoff_year"])
    return features_df.where(F.col("cutoff_score") < PASSING_SCORE).select(
        *_CASE_KEY, "metric_code", *FEATURES, "recovered"
    )


def fit_recovery(cases: DataFrame) -> Weights | None:
    """Fit a logistic regression of ``recovered`` on the features. Return None unless both classes are present."""
    if cases.select("recovered").distinct().count() < 2:
        return None
    training_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(cases)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_REG_PARAM, tol=1e-3
    )
    model = regression.fit(
        training_df.withColumn("label", F.col("recovered").cast("double"))
    )
    return {
        INTERCEPT: model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
    }


def predict_recovery_probability(model: Weights) -> Column:
    """Return the predicted recovery probability for a row of :func:`build_deficiency_cases`."""
    log_odds = sum(
        (F.lit(1) if term == INTERCEPT else F.col(term)) * weight
        for term, weight in model.items()
    )
    return F.round(1 / (1 + F.exp(-log_odds)), _DECIMALS)


def compute_roc_auc(
    forecasts: DataFrame, predictors: list[str]
) -> dict[str, float | None]:
    """Compute the exact ROC AUC of each low-cardinality predictor, or None unless both classes are present."""
    class_counts = F.count_if("recovered").alias("hits"), F.count_if(
        ~F.col("recovered")
    ).alias("misses")
    histogram = forecasts.groupBy(*predictors).agg(*class_counts).toArrow().to_pandas()
    auc_scores = {}
    for predictor in predictors:
        positives, negatives = (
            histogram.groupby(predictor)[["hits", "misses"]].sum().to_numpy(float).T
        )
        num_pairs = positives.sum() * negatives.sum()
        auc_scores[predictor] = (
            positives @ (np.cumsum(negatives) - negatives / 2) / num_pairs
            if num_pairs
            else None
        )
    return auc_scores


def deficiency_recovery_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_year: int = 2024,
    horizon_years: int = 2,
) -> DataFrame:
    """Predict the probability that each grade deficient at the start of ``cutoff_year`` passes within the horizon.

    Writes the weights to ``recovery_model``, and the ROC AUC of both the forecast and the raw score to
    ``recovery_evaluation``. If the training data lacks either class, the model falls back to
    :data:`BASELINE_WEIGHTS` and its ``fitted`` column is false.
    """
    training_year = cutoff_year - horizon_years
    cases = checkpoint(
        build_deficiency_cases(
            read_scores(spark, data_dir), [training_year, cutoff_year], horizon_years
        )
    )
    fitted_model = fit_recovery(cases.where(F.col("cutoff_year") == training_year))
    model = fitted_model or BASELINE_WEIGHTS
    forecasts = cases.where(F.col("cutoff_year") == cutoff_year).select(
        "country",
        "metric_code",
        "cutoff_score",
        "recovered",
        predict_recovery_probability(model).alias("probability"),
    )
    auc_scores = compute_roc_auc(forecasts, ["probability", "cutoff_score"])
    evaluation = create_small_df(
        spark, auc_scores.items(), "predictor string, roc_area double"
    )
    weights = weights_to_dataframe(spark, model).withColumn(
        "fitted", F.lit(fitted_model is not None)
    )
    TableStore(spark, output_dir).write_tables(
        {"recovery_model": weights, "recovery_evaluation": evaluation}
    )
    return forecasts


def _aggregate_report_activity(reports: PackedScores, horizon_years: int) -> DataFrame:
    """For each country and cutoff, count prior reports and flag in ``passes`` the metrics passed within the horizon."""
    years_since_cutoff = F.year("report_date") - F.col("cutoff_year")
    in_horizon = years_since_cutoff.between(0, horizon_years - 1)
    pass_masks = [
        F.bit_or(
            F.when(in_horizon, F.expr(digits_at_least(name, PASSING_SCORE))).otherwise(
                0
            )
        ).alias(name)
        for name in reports.word_names
    ]
    activity = reports.rows.groupBy(*_CASE_KEY).agg(
        F.log1p(F.count_if(years_since_cutoff < 0)).alias("log_reports"),
        F.log1p(F.count_if(years_since_cutoff.between(-horizon_years, -1))).alias(
            "log_recent_reports"
        ),
        *pass_masks,
    )
    return activity.withColumn(
        "passes", reports.score_array().cast("array<boolean>")
    ).drop(*reports.word_names)
