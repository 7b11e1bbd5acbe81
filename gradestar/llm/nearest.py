"""Approximate maximum inner product search using hash-prefix forests.

Vectors are hash-partitioned by id into shards of bounded size, which avoids skew even if a third of the rows share
one vector. Each shard is indexed by a forest and queried block by block. Candidates are scored exactly, and each
query keeps its top k across all shards. The search effort (how far to ascend the trees) is calibrated against
brute-force search on a sample of the queries.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gradestar.llm.batches import ddl_to_arrow_schema
from gradestar.llm.forest import PrefixForest
from gradestar.llm.training import sample_by_key
from gradestar.scratch import stage

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class ForestSettings:
    """Search settings. ``recall`` is the target recall, measured on a sample of at most ``audit_queries`` queries."""

    recall: float = 0.97
    audit_queries: int = 200
    trees: int = 128
    shard_rows: int = 2**15
    block_queries: int = 2**13


class NeighbourSearch:
    """Find the top ``k`` vectors by inner product for each query, excluding the vector with the query's own id.

    Both DataFrames need ``vec_id`` and ``embedding``; no other column is read. Rows with a null id are dropped, as are
    vectors that are null, empty, all zero or contain a null or non-finite value. Rows are deduplicated by id, keeping
    the vector that sorts first. Only vectors of the same dimension are compared.
    """

    def __init__(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        k: int,
        settings: ForestSettings = ForestSettings(),
    ):
        if k < 1:
            raise ValueError("k must be at least 1")
        self._k, self._settings = k, settings
        self._vectors = stage(_clean_vectors(vectors))
        self._queries = stage(_clean_vectors(queries))
        query_sample = sample_by_key(
            self._queries,
            self._queries.select("vec_id"),
            "vec_id",
            settings.audit_queries,
        )
        self._truth = stage(
            self._best(
                query_sample,
                _make_exact_search(k),
                f"{_NEIGHBOUR_SCHEMA}, effort double",
            )
        )

    def effort(self) -> float:
        """Return the number of entries to scan per indexed vector to reach the target recall on the sampled queries."""
        quantile = F.expr(
            f"percentile_disc({self._settings.recall}) WITHIN GROUP (ORDER BY effort)"
        )
        return self._truth.agg(quantile).first()[0] or 0.0

    def neighbours(self) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``, breaking ties by lowest id."""
        top_k = self._best(
            self._queries,
            _make_forest_search(self._k, self.effort()),
            _NEIGHBOUR_SCHEMA,
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def recall(self, neighbours: DataFrame) -> float:
        """Return the recall of ``neighbours`` on the sampled queries, or 1 if they have no true neighbours."""
        total = self._truth.count()
        return (
            self._truth.join(neighbours, ["query_id", "vec_id"], "semi").count() / total
            if total
            else 1.0
        )

    def _best(self, queries: DataFrame, search_fn: "_Search", schema: str) -> DataFrame:
        """Search every (shard, query block) tile and return the top ``k`` ranked results per query."""
        num_trees = self._settings.trees
        arrow_schema = ddl_to_arrow_schema(schema)

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return arrow_schema.empty_table()
            shard_vectors = _Vectors.of(shard)
            results = search_fn(
                PrefixForest(shard_vectors.values, num_trees),
                shard_vectors,
                _Vectors.of(block),
            )
            return pa.table(
                [np.concatenate(column) for column in zip(*results)],
                schema=arrow_schema,
            )

        num_shards = self._vectors.count() // self._settings.shard_rows + 1
        num_blocks = queries.count() // self._settings.block_queries + 1
        vectors_by_tile = _replicate_to_tiles(
            self._vectors, own=("shard", num_shards), every=("block", num_blocks)
        )
        queries_by_tile = _replicate_to_tiles(
            queries, own=("block", num_blocks), every=("shard", num_shards)
        )
        candidates = vectors_by_tile.cogroup(queries_by_tile).applyInArrow(
            search_tile, schema
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= self._k
        )


@dataclass(frozen=True)
class _Vectors:
    """Double-precision vectors of the same dimension, sorted by id."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Vectors":
        table = table.sort_by("vec_id")
        values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
        return cls(table["vec_id"].to_numpy(), values.reshape(len(table), -1))

    def best_of(
        self, indices: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, list]:
        """Return the top ``k`` row indices and their ``_NEIGHBOUR_SCHEMA`` columns. ``indices`` must be ascending."""
        indices = indices[self.ids[indices] != query_id]
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors get identical scores.
        scores = np.einsum("ij,j->i", self.values.take(indices, axis=0), query)
        if len(indices) > k:
            meets_cutoff = ~(scores < -np.partition(-scores, k - 1)[k - 1])
            indices = indices[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return indices[top_k], [
            np.full(len(top_k), query_id),
            self.ids[indices[top_k]],
            scores[top_k],
        ]


# Takes a shard's forest, its vectors and a block of queries, and yields each query's result columns.
_SearchFunction = Callable[[PrefixForest, _Vectors, _Vectors], Iterator[list]]


def _make_forest_search(k: int, effort: float) -> _SearchFunction:
    def search(
        forest: PrefixForest, shard: _Vectors, queries: _Vectors
    ) -> Iterator[list]:
        candidates = forest.candidates(
            queries.values, effort * forest.size, distinct=k + 1
        )
        for indices, query_id, query in zip(candidates, queries.ids, queries.values):
            yield shard.best_of(indices, query_id, query, k)[1]

    return search


def _make_exact_search(k: int) -> _SearchFunction:
    """Build a brute-force search that also reports the effort the forest would need to find each neighbour."""

    def search(
        forest: PrefixForest, shard: _Vectors, queries: _Vectors
    ) -> Iterator[list]:
        for query_id, query in zip(queries.ids, queries.values):
            indices, columns = shard.best_of(np.arange(forest.size), query_id, query, k)
            yield [*columns, forest.entries_to_reach(query, indices) / forest.size]

    return search


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        is_valid
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _replicate_to_tiles(
    vectors: DataFrame, own: tuple[str, int], every: tuple[str, int]
) -> GroupedData:
    """Hash-partition vectors along the ``own`` axis of the tile grid and replicate them along the ``every`` axis."""
    replicated = vectors.select(
        "vec_id",
        "embedding",
        F.size("embedding").alias("length"),
        F.pmod(F.xxhash64("vec_id", F.lit(own[0])), F.lit(own[1]))
        .cast("int")
        .alias(own[0]),
        F.explode(F.sequence(F.lit(0), F.lit(every[1] - 1))).alias(every[0]),
    )
    return replicated.groupBy("shard", "block", "length")
