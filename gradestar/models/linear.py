"""Linear models of country score profiles.

Each model has one parameter per metric, regardless of the number of countries. One pass aggregates a matrix of
that dimension, the system is solved exactly, and a second pass scores the countries.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.expressions import create_small_df
from gradestar.functions.grades import COMPLIANCE, EFFECTIVENESS
from gradestar.models.profiles import (
    NEUTRAL_SCORE,
    Profiles,
    fill_missing_scores,
    count_rated_scores,
    mean_rated_score,
    read_profiles,
)
from gradestar.operators.matrices import dot, compute_moments, sum_over_batches
from gradestar.sinks.store import TableStore

INTERCEPT = "intercept"

Weights = dict[str, float]


def fit_metric_effects(profiles: Profiles) -> tuple[float, Weights]:
    """Fit ``score = mean + country effect + metric effect`` with a unit ridge penalty on all effects.

    Returns the mean and the effects of the rated metrics. Given the metric effects, a country's effect is
    ``sum(residuals) / (rating count + 1)``. Substituting this reduces the normal equations to the metric effects.
    """
    num_metrics = len(profiles.metrics)

    def compute_partial_sums(scores: np.ndarray) -> np.ndarray:
        observed = (scores > 0).astype(float)
        weights = observed / (observed.sum(axis=1, keepdims=True) + 1)
        return np.vstack(
            [
                weights.T @ observed,
                weights.T @ scores.sum(axis=1),
                scores.sum(axis=0),
                observed.sum(axis=0),
            ]
        )

    sums = sum_over_batches(
        profiles.rows, F.col("scores"), compute_partial_sums
    ).reshape(-1, num_metrics)
    if not len(sums):
        return 0.0, {}
    country_terms, totals, counts = sums[num_metrics:]
    mean = totals.sum() / counts.sum()
    reduced_gram = np.diag(counts) - sums[:num_metrics]
    effects = np.linalg.solve(
        reduced_gram + np.eye(num_metrics),
        totals - country_terms - mean * reduced_gram.sum(axis=1),
    )
    return float(mean), {
        code: effect
        for code, effect, count in zip(profiles.codes, effects, counts)
        if count
    }


def adjust_for_difficulty(
    profiles: Profiles, mean: float, effects: Weights
) -> DataFrame:
    """Return each country's raw average and its expected score on a metric of average difficulty."""
    count = count_rated_scores()
    raw_avg = mean_rated_score()
    total_metric_effect = dot(
        F.transform("scores", lambda score: F.signum(score)),
        _to_weight_vector(profiles, effects),
    )
    adjusted_score = mean + (count * (raw_avg - mean) - total_metric_effect) / (
        count + 1
    )
    return profiles.rows.select(
        "country",
        count.alias("metrics_rated"),
        raw_avg.alias("raw_avg"),
        adjusted_score.alias("adjusted_score"),
    )


def fit_index_weights(profiles: Profiles) -> tuple[Weights, float | None]:
    """Return the first principal component of the filled profiles and its explained variance ratio.

    Returns ``({}, None)`` if there are no profiles or they have zero variance.
    """
    moments = compute_moments(profiles.rows, fill_missing_scores())
    if moments is None or not moments.covariance.any():
        return {}, None
    eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
    weights = (
        eigenvectors[:, -1] if eigenvectors[:, -1].sum() >= 0 else -eigenvectors[:, -1]
    )
    return dict(zip(profiles.codes, weights)), float(
        eigenvalues[-1] / moments.covariance.trace()
    )


def fit_effectiveness(profiles: Profiles, penalty: float) -> Weights:
    """Fit a ridge regression of mean effectiveness on the filled compliance scores, with an unpenalized intercept.

    Minimizes the mean squared error plus ``penalty`` times the sum of squared weights. Returns an empty dict if
    no country has both compliance and effectiveness scores.
    """
    compliance = profiles.scores_of(COMPLIANCE)
    target = mean_rated_score(profiles.scores_of(EFFECTIVENESS))
    training_df = profiles.rows.filter(
        (count_rated_scores(compliance) > 0) & target.isNotNull()
    )
    moments = compute_moments(
        training_df, F.array_append(fill_missing_scores(compliance), target)
    )
    if moments is None:
        return {}
    feature_cov = moments.covariance[:-1, :-1]
    weights = np.linalg.solve(
        feature_cov + penalty * np.eye(len(feature_cov)), moments.covariance[:-1, -1]
    )
    codes = [metric.code for metric in profiles.metrics if metric.family == COMPLIANCE]
    return {
        INTERCEPT: moments.mean[-1] - moments.mean[:-1] @ weights,
        **dict(zip(codes, weights)),
    }


def predict_effectiveness(profiles: Profiles, model: Weights) -> DataFrame:
    """Return the actual and predicted mean effectiveness for every country with compliance scores."""
    predicted = F.lit(None).cast("double")
    if model:
        missing_weight = sum(
            weight
            for code, weight in model.items()
            if code not in (INTERCEPT, *profiles.codes)
        )
        predicted = dot(
            fill_missing_scores(), _to_weight_vector(profiles, model)
        ) + float(model[INTERCEPT] + missing_weight * NEUTRAL_SCORE)
    assessed_df = profiles.rows.filter(
        count_rated_scores(profiles.scores_of(COMPLIANCE)) > 0
    )
    actual = mean_rated_score(profiles.scores_of(EFFECTIVENESS))
    return assessed_df.select(
        "country", actual.alias("actual_eff"), predicted.alias("predicted_eff")
    )


def weights_to_dataframe(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert weights to a (``term``, ``weight``) DataFrame for publishing."""
    return create_small_df(spark, weights.items(), "term string, weight double")


def load_weights(store: TableStore, table_name: str) -> Weights:
    """Load published weights to score new countries without refitting."""
    return dict(store.read(table_name).collect())


def difficulty_adjusted_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute scores comparable across countries rated on different metrics, and publish ``metric_effects``."""
    profiles = read_profiles(spark, data_dir)
    mean, effects = fit_metric_effects(profiles)
    TableStore(spark, output_dir).publish(
        "metric_effects", weights_to_dataframe(spark, effects)
    )
    return adjust_for_difficulty(profiles, mean, effects)


def composite_rating_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each country's index from the first principal component and publish ``index_weights``."""
    profiles = read_profiles(spark, data_dir)
    weights, variance_ratio = fit_index_weights(profiles)
    TableStore(spark, output_dir).publish(
        "index_weights", weights_to_dataframe(spark, weights)
    )
    index = (
        dot(fill_missing_scores(), _to_weight_vector(profiles, weights))
        if weights
        else F.lit(None).cast("double")
    )
    variance_ratio_col = F.lit(variance_ratio).cast("double")
    return profiles.rows.select(
        "country",
        index.alias("index_value"),
        variance_ratio_col.alias("explained_share"),
    )


def effectiveness_from_compliance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 0.1,
) -> DataFrame:
    """Predict effectiveness from compliance, even where it was never assessed, and publish ``effectiveness_model``."""
    profiles = read_profiles(spark, data_dir)
    model = fit_effectiveness(profiles, penalty)
    TableStore(spark, output_dir).publish(
        "effectiveness_model", weights_to_dataframe(spark, model)
    )
    return predict_effectiveness(profiles, model)


def _to_weight_vector(profiles: Profiles, weights: Weights) -> np.ndarray:
    return np.array([weights.get(code, 0.0) for code in profiles.codes])
