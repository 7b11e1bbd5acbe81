import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradestar.llm.factorization import FactorizationMachine, SparseRows
from gradestar.llm.quality import fit_quality_model
from gradestar.llm.queries import quality_scores
from gradestar.llm.training import HoldoutFold, sample_labelled_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    random_words,
    read_sample_table,
)
from tests.support import assert_same_rows, to_tuples


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(len(dense), *np.nonzero(dense), dense[np.nonzero(dense)])


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6, 9)) * (rng.random((6, 9)) < 0.6)
    parameters = rng.normal(size=(4, 9))
    weights, factors = parameters[0], parameters[1:].T
    interactions = [
        sum(factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(range(9), 2))
        for x in features
    ]
    assert np.allclose(
        FactorizationMachine(parameters).log_odds(to_sparse_rows(features)),
        features @ weights + interactions,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    features = to_sparse_rows(rng.normal(size=(5, 4)))
    parameters = rng.normal(size=(3, 4))
    targets = np.arange(5) % 2

    def loss(delta: np.ndarray) -> float:
        log_odds = FactorizationMachine(parameters + delta).log_odds(features)
        return np.mean(np.logaddexp(0, log_odds) - targets * log_odds)

    numerical_grad = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(12).reshape(12, 3, 4)
    ]
    assert np.allclose(
        FactorizationMachine(parameters).gradient(features, targets).ravel(),
        numerical_grad,
        atol=1e-6,
    )


def test_learns_interaction_between_words_and_metadata(spark):
    """Recipes are high quality on one site and code on the other, an interaction no linear model can represent."""
    rng = random.Random(3)
    topics = [["flour", "sugar", "oven"], ["import", "return", "class"]]
    rows = [
        (n, " ".join(topics[n % 2] * 3 + random_words(rng, 6)), n // 2 % 2)
        for n in range(600)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, site int")
    labels = {doc_id: int(doc_id % 2 == site) for doc_id, _, site in rows}
    model = fit_quality_model(
        docs_df, make_labels_df(spark, list(labels.items())[:400]), metadata=["site"]
    )
    holdout_predictions = to_tuples(
        docs_df.filter("doc_id >= 400").select(
            "doc_id", (model.score() > 0.5).cast("int")
        )
    )
    assert (
        np.mean(
            [labels[doc_id] == predicted for doc_id, predicted in holdout_predictions]
        )
        > 0.95
    )


def test_holdout_accuracy_on_sample_corpus(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table(medium_dir, "labels")
    }
    scores = quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95


def test_edge_case_scores_depend_only_on_text(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    model = fit_quality_model(
        docs_df,
        make_labels_df(
            spark, [(9001, 0), (9005, 1), (9005, 1), (9006, None), (None, 1)]
        ),
        steps=20,
    )
    coalesced = to_tuples(
        docs_df.coalesce(1).select(F.coalesce("text", F.lit("")), model.score())
    )
    repartitioned = to_tuples(
        docs_df.repartition(8).select(F.coalesce("text", F.lit("")), model.score())
    )
    assert len(set(coalesced + repartitioned)) == len(dict(coalesced)) and all(
        0 <= score <= 1 for _, score in coalesced
    )


@pytest.mark.parametrize("known, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, known, expected):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs_df, make_labels_df(spark, known))
    assert_same_rows(docs_df.select(model.score()), [(expected,)] * 2)
    assert make_documents_df(spark, []).select(model.score()).isEmpty()


def test_training_sample_is_bounded_deterministic_and_excludes_holdout(spark):
    docs_df = make_documents_df(spark, [(i % 500, "text") for i in range(1_500)])
    train_labels_df = HoldoutFold(5, 0).training_labels(
        make_labels_df(spark, [(doc_id, 1) for doc_id in range(500)]), "label"
    )
    first, second = (
        sorted(
            sample_labelled_documents(
                docs_df, train_labels_df.repartition(num_partitions), 50
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 50
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 for row in first)
