import numpy as np
import pytest

from gradestar.llm.forest import PrefixForest
from gradestar.llm.nearest import ForestSettings, NeighbourSearch
from gradestar.llm.queries import nearest_vectors
from tests.llm.support import read_sample_table
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def make_clustered_vectors(seed: int, count: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 50, 24))
    vectors = centroids[rng.integers(len(centroids), size=count)] + 0.3 * rng.normal(
        size=(count, 24)
    )
    return (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )


def validate_and_compute_recall(
    neighbours: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate the ranking and scores of the results, and return recall@k against a brute-force search."""
    hits = 0
    for query_id in query_ids:
        rows = sorted(
            (row for row in neighbours if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert np.allclose(
            [row.score for row in rows],
            scores[[row.vec_id for row in rows]],
            rtol=1e-12,
        )
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        hits += len(set(expected_ids) & {row.vec_id for row in rows})
    assert len(neighbours) == k * len(query_ids)
    return hits / len(neighbours)


def test_forest_has_high_recall_with_few_candidates_on_clustered_vectors():
    vectors = make_clustered_vectors(1, 10_000)
    forest = PrefixForest(vectors, trees=32)
    queries = vectors[:100]
    candidates = list(forest.candidates(queries, entries=500, distinct=11))
    hits = [
        np.isin(np.argsort(-vectors @ query)[:10], rows)
        for query, rows in zip(queries, candidates)
    ]
    assert np.mean(hits) > 0.95 and np.mean(list(map(len, candidates))) < 0.05 * len(
        vectors
    )


def test_entries_to_reach_returns_minimum_search_budget():
    vectors = make_clustered_vectors(2, 1_000)
    forest = PrefixForest(vectors, trees=8)
    rows = np.arange(0, 1_000, 25)
    for row, entries in zip(rows, forest.entries_to_reach(vectors[1], rows)):
        assert row in next(forest.candidates(vectors[1:2], entries, distinct=0))
        assert entries == 1 or row not in next(
            forest.candidates(vectors[1:2], entries - 1, distinct=0)
        )


@pytest.mark.parametrize("shape", ["noise", "uneven lengths", "a third coincide"])
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(3_000, 24))
        if shape == "noise"
        else make_clustered_vectors(3, 3_000)
    )
    if shape == "uneven lengths":
        vectors = (vectors + 0.2) * rng.lognormal(size=(3_000, 1))
    if shape == "a third coincide":
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    settings = ForestSettings(
        audit_queries=60, trees=32, shard_rows=1_100, block_queries=100
    )
    search = NeighbourSearch(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, settings
    )
    neighbours = search.neighbours()
    assert (
        validate_and_compute_recall(
            neighbours.collect(), vectors, range(0, 3_000, 20), 10
        )
        >= 0.9
        and search.recall(neighbours) >= 0.96
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (2, [-(2.0**120), 0.0]),
        (4, [9.0]),
    ]
    rows = [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = spark.createDataFrame(
        [(*row, "x", "y") for row in rows], f"{SCHEMA}, score string, shard string"
    )
    neighbours = NeighbourSearch(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 4"), 20
    ).neighbours()
    assert_same_rows(
        neighbours, [(0, 1, 1, 2.0), (0, 2, 3, 2.0), (0, 3, 2, -(2.0**120))]
    )
    assert (
        NeighbourSearch(vectors_df.limit(0), vectors_df.limit(0), 20)
        .neighbours()
        .isEmpty()
    )


def test_recall_on_sample_embeddings(spark, medium_dir):
    rows = sorted(
        read_sample_table(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            nearest_vectors(spark, medium_dir).collect(),
            vectors,
            range(0, len(rows), 20),
            20,
        )
        >= 0.9
    )
