"""Impute missing country grades with probabilistic PCA.

Scores are modelled as a few latent factors per country plus noise (Tipping and Bishop, 1999). The model has a
closed-form solution given the metric covariances, which are aggregated in one pass, so fitting needs no iteration.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.digits import HIGHEST_DIGIT
from gradestar.functions.expressions import nested_literal, create_small_df
from gradestar.functions.grades import SCORES, Metric
from gradestar.models.profiles import NEUTRAL_SCORE, Profiles
from gradestar.operators.matrices import sum_over_batches, to_matrix
from gradestar.operators.packed import PackedScores, PackedWord
from gradestar.plans.cleaning import read_scores
from gradestar.scratch import checkpoint
from gradestar.sinks.store import TableStore

NUM_FACTORS = 6

# One rating in this many is held out for evaluation.
HOLDOUT_MODULUS = 10

# Rounding to integer grades alone adds this much variance, so a lower noise estimate would overfit.
_MIN_NOISE_VARIANCE = 1 / 12


@dataclass(frozen=True)
class FactorModel:
    """Probabilistic PCA parameters: per-metric means and factor loadings, and a shared noise variance."""

    overall_mean: float
    means: np.ndarray
    loadings: np.ndarray
    noise: float

    def estimate(self, scores: np.ndarray) -> np.ndarray:
        """Return the expected value of every score, conditional on the observed scores (those above 0)."""
        observed = (scores > 0).astype(float)
        num_factors = self.loadings.shape[1]
        precision = np.einsum(
            "cm,mi,mj->cij", observed, self.loadings, self.loadings, optimize=True
        )
        projections = (observed * (scores - self.means)) @ self.loadings
        latent_factors = np.linalg.solve(
            precision + self.noise * np.eye(num_factors), projections[..., None]
        )[..., 0]
        return np.clip(
            self.means + latent_factors @ self.loadings.T, min(SCORES), max(SCORES)
        )

    def baseline(self, scores: np.ndarray) -> np.ndarray:
        """Return the baseline estimate: country mean plus metric mean minus overall mean."""
        counts = (scores > 0).sum(axis=1, keepdims=True)
        country_bias = (
            scores.sum(axis=1, keepdims=True) - counts * self.overall_mean
        ) / np.maximum(counts, 1)
        return np.clip(self.means + country_bias, min(SCORES), max(SCORES))


def split_holdout(scores: PackedScores) -> Profiles:
    """Split the current grades into a training array, ``scores``, and a holdout array, ``held_out``.

    A grade is held out if its report's ``row_ord`` plus its metric number is a multiple of ten. The split is
    deterministic and evenly distributed across reports and metrics.
    """
    latest = scores.latest("country")
    masks = {word.name: _holdout_mask(word) for word in latest.words}
    split_df = latest.rows.groupBy("country").agg(
        *(
            F.bit_or(F.col(name).bitwiseAND(F.bitwise_not(mask))).alias(name)
            for name, mask in masks.items()
        ),
        F.struct(
            *(
                F.bit_or(F.col(name).bitwiseAND(mask)).alias(name)
                for name, mask in masks.items()
            )
        ).alias("held"),
    )
    score_array = latest.score_array().cast("array<tinyint>")
    training_df = split_df.select("country", score_array.alias("scores"), "held.*")
    return Profiles(
        checkpoint(
            training_df.select("country", "scores", score_array.alias("held_out"))
        ),
        scores.metrics,
    )


def fit_factor_model(profiles: Profiles, factors: int = NUM_FACTORS) -> FactorModel:
    """Fit the model to ``scores``. Each pairwise covariance uses only the countries rated on both metrics."""
    num_metrics = len(profiles.metrics)

    def compute_pair_sums(scores: np.ndarray) -> np.ndarray:
        observed = (scores > 0).astype(float)
        return np.stack([observed.T @ observed, scores.T @ observed, scores.T @ scores])

    sums = sum_over_batches(profiles.rows, F.col("scores"), compute_pair_sums)
    counts, totals, products = (
        sums.reshape(3, num_metrics, num_metrics)
        if len(sums)
        else np.zeros((3, num_metrics, num_metrics))
    )
    overall_mean = totals.trace() / counts.trace() if counts.any() else NEUTRAL_SCORE
    means = np.divide(
        totals.diagonal(),
        counts.diagonal(),
        out=np.full(num_metrics, overall_mean),
        where=counts.diagonal() > 0,
    )
    scatter_matrix = (
        products - totals * means - (totals * means).T + counts * np.outer(means, means)
    )
    # Adding 1 to the denominator shrinks covariances estimated from few countries towards 0.
    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix / (counts + 1))
    noise = max(
        eigenvalues[:-factors].mean() if num_metrics > factors else 0,
        _MIN_NOISE_VARIANCE,
    )
    # Marchenko-Pastur upper edge: the largest eigenvalue expected from noise alone at this sample size.
    threshold = noise * (1 + np.sqrt(num_metrics / (counts.max() + 1))) ** 2
    loadings = (
        eigenvectors
        * np.sqrt(np.where(eigenvalues > threshold, eigenvalues - noise, 0))
    )[:, -factors:]
    return FactorModel(overall_mean, means, loadings, noise)


def impute_scores(profiles: Profiles, model: FactorModel) -> DataFrame:
    """Return the model's ``estimate`` and the ``baseline`` for every held-out or missing score."""

    def impute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = to_matrix(batch["scores"])
            missing_indices = np.nonzero(scores == 0)
            actual = to_matrix(batch["held_out"])[missing_indices]
            yield pa.record_batch(
                {
                    "country": batch["country"].take(missing_indices[0]),
                    "metric_code": pa.array(codes).take(missing_indices[1]),
                    "actual_score": pa.array(actual, mask=actual == 0),
                    "estimate": model.estimate(scores)[missing_indices],
                    "baseline": model.baseline(scores)[missing_indices],
                }
            )

    codes = profiles.codes
    schema = "country string, metric_code string, actual_score double, estimate double, baseline double"
    return profiles.rows.mapInArrow(impute_batches, schema).filter(
        F.col("metric_code").isin(_get_rated_metric_codes(profiles))
    )


def compute_holdout_rmse(estimates_df: DataFrame) -> DataFrame:
    """Return one row with the number of held-out scores and the RMSE of the model and the baseline."""

    def rmse(column: str) -> Column:
        return F.sqrt(F.avg((F.col(column) - F.col("actual_score")) ** 2))

    return estimates_df.agg(
        F.count("actual_score").alias("held_out"),
        rmse("estimate").alias("model_rmse"),
        rmse("baseline").alias("baseline_rmse"),
    )


def missing_rating_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors: int = NUM_FACTORS,
) -> DataFrame:
    """Impute missing and held-out grades, and publish ``imputation_model`` and ``imputation_errors``."""
    profiles = split_holdout(read_scores(spark, data_dir))
    model = fit_factor_model(profiles, factors)
    estimates_df = impute_scores(profiles, model)
    parameters = [
        (*metric, model.noise)
        for metric in zip(profiles.codes, model.means, model.loadings.tolist())
    ]
    schema = "metric_code string, mean double, loadings array<double>, noise double"
    tables = {
        "imputation_model": create_small_df(spark, parameters, schema),
        "imputation_errors": compute_holdout_rmse(estimates_df),
    }
    TableStore(spark, output_dir).write_tables(tables)
    return estimates_df.drop("baseline")


def _holdout_mask(word: PackedWord) -> Column:
    """Return a bitmask selecting the packed word's held-out digits for the current row."""
    masks = [0] * HOLDOUT_MODULUS
    for metric, shift in zip(word.metrics, word.shifts):
        masks[-_parse_metric_number(metric) % HOLDOUT_MODULUS] |= HIGHEST_DIGIT << shift
    return nested_literal(masks, "array<bigint>")[
        F.pmod("row_ord", F.lit(HOLDOUT_MODULUS))
    ]


def _parse_metric_number(metric: Metric) -> int:
    digits = re.search("[0-9]+", metric.code)
    return int(digits[0]) if digits else 0


def _get_rated_metric_codes(profiles: Profiles) -> list[str]:
    """Return the codes of metrics rated for at least one country. Other metrics can't be imputed."""
    grades_df = profiles.rows.select(
        F.posexplode(F.concat("scores", "held_out")).alias("position", "score")
    )
    positions = (
        grades_df.filter(F.col("score") > 0).select("position").distinct().collect()
    )
    return sorted(
        {profiles.codes[row.position % len(profiles.codes)] for row in positions}
    )
