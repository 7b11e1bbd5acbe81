"""Helpers for building small test corpora. All texts in this module are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Covers null and duplicate IDs, duplicate rows, and null, empty, blank, special-character and very long texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "word"),
    (9005, "the very same row twice"),
    (9005, "the very same row twice"),
    (9006, "one id with this text"),
    (9006, "and that id with quite another"),
    (None, "a text without any id"),
    (
        -(2**63),
        "nul \0 and \U0001f600 and ß İ ǅ 漢字 a b c  d\x1ce <|endoftext|> <s> ▁",
    ),
    (2**63 - 1, " ".join(f"long{i % 50_021}" for i in range(120_000))),
    (9007, "x" * 30_000),
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "key",
    "rank",
    "document",
    "salt",
    "node",
    "label",
    "count",
    "range",
    "seed",
    "a.b",
)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to test for name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def random_words(rng: random.Random, count: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def substitute_words(
    words: list[str], positions: Iterable[int], prefix: str = "x"
) -> list[str]:
    positions = set(positions)
    return [
        f"{prefix}{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def read_sample_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_sample(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the ``documents`` table in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return conn.sql(sql).fetchall()
