"""Tests for the models against direct solutions on the full current ratings matrix and against holdout ratings."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from gradestar.models.clusters import country_profile_clusters
from gradestar.models.imputation import missing_rating_estimates
from gradestar.models.linear import (
    composite_rating_index,
    difficulty_adjusted_scores,
    effectiveness_from_compliance,
    load_weights,
    predict_effectiveness,
)
from gradestar.models.peers import peer_countries
from gradestar.models.profiles import read_profiles
from gradestar.models.recovery import deficiency_recovery_forecast
from gradestar.sinks.store import TableStore
from gradestar.sources.tables import RATING_SHEET
from tests.support import (
    assert_same_rows,
    read_table,
    make_report_row,
    run_reference_query,
    to_tuples,
    write_table,
)

COMPLIANCE_CODES = [f"R.{number}" for number in range(1, 41)]
EFFECTIVENESS_CODES = [f"IO{number}" for number in range(1, 12)]


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ratings(tables) -> pd.DataFrame:
    return run_reference_query("current_ratings", tables).to_pandas()


@pytest.fixture(scope="module")
def scores(ratings) -> pd.DataFrame:
    wide = ratings.pivot(index="country", columns="metric_code", values="score_numeric")
    return wide.reindex(columns=COMPLIANCE_CODES + EFFECTIVENESS_CODES)


def index_by_country(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("country").sort_index()


def compute_roc_auc(predictions: pd.Series, labels: pd.Series) -> float:
    differences = (
        predictions[labels].to_numpy()[:, None] - predictions[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def test_difficulty_adjustment_matches_ridge_solution(
    spark, tables, ratings, scores, output_dir
):
    design = pd.get_dummies(ratings[["country", "metric_code"]]).to_numpy(float)
    mean = ratings.score_numeric.mean()
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (ratings.score_numeric - mean),
    )
    expected = zip(
        scores.index, scores.count(axis=1), scores.mean(axis=1), mean + effects
    )
    assert_same_rows(difficulty_adjusted_scores(spark, tables, output_dir), expected)
    metric_effects = zip(sorted(set(ratings.metric_code)), effects[len(scores) :])
    assert_same_rows(
        TableStore(spark, output_dir).read("metric_effects"), metric_effects
    )


def test_composite_index_matches_first_principal_component(
    spark, tables, scores, output_dir
):
    profiles = scores.fillna(2.5)
    weights = np.linalg.svd(profiles - profiles.mean()).Vh[0]
    index = profiles @ (weights * np.sign(weights.sum()))
    expected = [
        (country, value, index.var() / profiles.var().sum())
        for country, value in index.items()
    ]
    assert_same_rows(composite_rating_index(spark, tables, output_dir), expected)
    assert TableStore(spark, output_dir).read("index_weights").count() == 51


def test_fitted_and_stored_effectiveness_models_match_ridge_solution(
    spark, tables, scores, output_dir
):
    assessed = scores.dropna(how="all", subset=COMPLIANCE_CODES)
    design = np.column_stack(
        [np.ones(len(assessed)), assessed[COMPLIANCE_CODES].fillna(2.5)]
    )
    actual = assessed[EFFECTIVENESS_CODES].mean(axis=1)
    penalty_rows = np.sqrt(0.1 * actual.count()) * np.eye(41)[1:]
    weights = np.linalg.lstsq(
        np.vstack([design[actual.notna()], penalty_rows]), [*actual.dropna(), *[0] * 40]
    )[0]
    expected = list(
        zip(assessed.index, actual.replace({np.nan: None}), design @ weights)
    )
    assert_same_rows(effectiveness_from_compliance(spark, tables, output_dir), expected)
    stored_weights = load_weights(TableStore(spark, output_dir), "effectiveness_model")
    assert_same_rows(
        predict_effectiveness(read_profiles(spark, tables), stored_weights), expected
    )


def test_peers_are_exact_for_small_inputs(spark, tables, scores):
    profiles, expected = scores.fillna(2.5), []
    for country, profile in profiles.iterrows():
        others = profiles.drop(country)
        nearest = sorted(zip(np.linalg.norm(others - profile, axis=1), others.index))[
            :5
        ]
        expected += [
            (country, rank, peer, distance)
            for rank, (distance, peer) in enumerate(nearest, 1)
        ]
    assert_same_rows(peer_countries(spark, tables), expected)


def test_clusters_converge_and_fit_no_worse_than_score_tiers(
    spark, tables, scores, output_dir
):
    profiles = scores.fillna(2.5)
    clusters = index_by_country(country_profile_clusters(spark, tables, output_dir))
    centroids = profiles.groupby(clusters.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert np.allclose(
        clusters.distance, distances[np.arange(len(profiles)), clusters.cluster_no]
    )
    assert np.isclose(clusters.distance, distances.min(axis=1)).mean() >= 0.98

    tiers = 6 * (profiles.sum(axis=1).rank(method="first") - 1) // len(profiles)
    assert (clusters.distance**2).sum() <= (
        (profiles - profiles.groupby(tiers).transform("mean")) ** 2
    ).sum().sum()
    sizes = TableStore(spark, output_dir).read("cluster_centres").drop("centre")
    assert_same_rows(sizes, clusters.cluster_no.value_counts().items())


@pytest.mark.parametrize("distinct", [1, 3, 6, 7])
def test_clusters_when_most_countries_share_one_profile(spark, data_dir, distinct):
    grades = [{"r_1": "C"}] * 40 + [
        {f"r_{number}": "C"} for number in range(2, distinct + 1)
    ]
    write_table(
        data_dir,
        RATING_SHEET,
        [
            make_report_row(n, f"land {n:02}", "2020", **cells)
            for n, cells in enumerate(grades)
        ],
    )
    clusters = index_by_country(country_profile_clusters(spark, data_dir))
    assert set(clusters.cluster_no) == set(range(min(distinct, 6)))
    assert clusters.cluster_no.iloc[:40].nunique() == 1


def test_approximate_peers_are_within_tolerance_when_input_exceeds_block_size(
    spark, data_dir
):
    rng = np.random.default_rng(1)
    latent_scores = rng.normal(size=(3_000, 1)) + rng.normal(size=(3_000, 40))
    scores = np.clip(np.rint(2.5 + latent_scores), 1, 4).astype(int)
    grades = [
        {
            f"r_{number}": "NC PC LC C".split()[score - 1]
            for number, score in enumerate(row, 1)
        }
        for row in scores
    ]
    write_table(
        data_dir,
        RATING_SHEET,
        [make_report_row(n, str(n), "2020", **cells) for n, cells in enumerate(grades)],
    )
    countries, _, peers, distances = np.array(
        to_tuples(peer_countries(spark, data_dir)), dtype=float
    ).T
    countries = countries.astype(int)
    peers = peers.astype(int)

    sq_norms = (scores**2).sum(axis=1)
    kth_distances = np.sqrt(
        np.partition(sq_norms[:, None] + sq_norms - 2.0 * scores @ scores.T, 5)[:, 5]
    )
    assert (np.bincount(countries) == 5).all() and (countries != peers).all()
    assert np.allclose(
        distances, np.linalg.norm(scores[countries] - scores[peers], axis=1)
    )
    assert (distances <= 1.1 * kth_distances[countries]).mean() >= 0.9


def test_models_handle_zero_variance_and_no_training_data(spark, data_dir, output_dir):
    write_table(
        data_dir,
        RATING_SHEET,
        [make_report_row(n, name, "2023", r_1="PC") for n, name in enumerate("abc")],
    )
    assert_same_rows(
        composite_rating_index(spark, data_dir), [(name, None, None) for name in "abc"]
    )
    assert_same_rows(
        effectiveness_from_compliance(spark, data_dir),
        [(name, None, None) for name in "abc"],
    )
    assert_same_rows(
        peer_countries(spark, data_dir).where("country = 'b'"),
        [("b", 1, "a", 0.0), ("b", 2, "c", 0.0)],
    )
    assert (
        deficiency_recovery_forecast(spark, data_dir, output_dir)
        .where("probability BETWEEN 0 AND 1")
        .count()
        == 3
    )
    assert (
        TableStore(spark, output_dir).read("recovery_model").where("fitted").isEmpty()
    )


def is_holdout(ratings: pd.DataFrame) -> pd.Series:
    return (
        ratings.row_ord % 10 + ratings.metric_code.str.extract(r"(\d+)")[0].astype(int)
    ) % 10 == 0


def test_imputation_covers_missing_ratings_and_outperforms_baseline(
    spark, tables, ratings, output_dir
):
    training = ratings[~is_holdout(ratings)]
    holdout = ratings[is_holdout(ratings)]
    key_cols = ["country", "metric_code"]
    estimates = (
        missing_rating_estimates(spark, tables, output_dir)
        .toArrow()
        .to_pandas()
        .set_index(key_cols)
    )
    all_pairs = pd.MultiIndex.from_product(
        [ratings.country.unique(), ratings.metric_code.unique()]
    )
    assert sorted(estimates.index) == sorted(
        all_pairs.difference(training.set_index(key_cols).index)
    )
    assert (
        estimates.actual_score.dropna().to_dict()
        == holdout.set_index(key_cols).score_numeric.to_dict()
    )
    assert estimates.estimate.between(1, 4).all()

    global_mean = training.score_numeric.mean()
    means = [
        holdout[col].map(training.groupby(col).score_numeric.mean()).fillna(global_mean)
        for col in key_cols
    ]
    baseline_rmse = np.sqrt(
        (((sum(means) - global_mean).clip(1, 4) - holdout.score_numeric) ** 2).mean()
    )
    model_rmse = np.sqrt(((estimates.estimate - estimates.actual_score) ** 2).mean())
    assert len(holdout) < 1000 or model_rmse < baseline_rmse
    stored_errors = TableStore(spark, output_dir).read("imputation_errors")
    assert_same_rows(stored_errors, [(len(holdout), model_rmse, baseline_rmse)])


def test_holdout_ratings_do_not_leak_into_estimates(spark, small_dir, data_dir):
    ratings = run_reference_query("current_ratings", small_dir).to_pandas()
    sheet = {row["row_ord"]: row for row in read_table(small_dir, RATING_SHEET)}
    for rating in ratings[is_holdout(ratings)].itertuples():
        sheet[rating.row_ord][rating.metric_code.lower().replace(".", "_")] = (
            "NC" if rating.type == "TC" else "HE"
        )
    write_table(data_dir, RATING_SHEET, sheet.values())
    before, after = (
        missing_rating_estimates(spark, path).drop("actual_score")
        for path in (small_dir, data_dir)
    )
    assert_same_rows(after, to_tuples(before))


def test_forecast_outperforms_cutoff_score_baseline(spark, tables, output_dir):
    history = (
        run_reference_query("long_ratings", tables)
        .to_pandas()
        .sort_values(["report_date", "row_ord"])
    )
    year = history.report_date.dt.year
    key_cols = ["country", "metric_code"]
    cutoff_scores = history[year < 2024].groupby(key_cols).score_numeric.last()
    passed = set(
        history[year.between(2024, 2025) & (history.score_numeric >= 3)]
        .set_index(key_cols)
        .index
    )
    forecast = deficiency_recovery_forecast(spark, tables, output_dir)
    expected = [
        (*pair, score, pair in passed)
        for pair, score in cutoff_scores.items()
        if score <= 2
    ]
    assert_same_rows(forecast.drop("probability"), expected)

    predictions = index_by_country(forecast)
    auc = {
        col: compute_roc_auc(predictions[col], predictions.recovered)
        for col in ("probability", "cutoff_score")
    }
    assert predictions.probability.between(0, 1).all()
    assert len(predictions) < 1000 or auc["probability"] > auc["cutoff_score"] + 0.1
    assert_same_rows(
        TableStore(spark, output_dir).read("recovery_evaluation"), auc.items()
    )


def test_reports_after_cutoff_do_not_leak_into_forecast(spark, small_dir, data_dir):
    dates = to_tuples(run_reference_query("parse_report_dates", small_dir))
    post_cutoff_ords = {
        row_ord for row_ord, date in dates if date and date.year >= 2024
    }
    pre_cutoff_rows = [
        row
        for row in read_table(small_dir, RATING_SHEET)
        if row["row_ord"] not in post_cutoff_ords
    ]
    write_table(data_dir, RATING_SHEET, pre_cutoff_rows)
    full, truncated = (
        deficiency_recovery_forecast(spark, path).drop("recovered")
        for path in (small_dir, data_dir)
    )
    assert_same_rows(truncated, to_tuples(full))
