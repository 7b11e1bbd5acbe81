"""Corpus table access and the document column expressions shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.operators.joins import broadcast_if_small
from gradestar.operators.spreading import repartition_if_small


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its stored schema, repartitioning small inputs across all cores."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, file_name)


def sanitize_text(text: Column | str = "text") -> Column:
    """Sanitize text for all operators: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key() -> Column:
    """Build a composite key of ID and text hash, which distinguishes documents even with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def join_on_document(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) the documents listed in ``keys.document``, preserving all their columns."""
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    return keyed_docs.join(
        broadcast_if_small(keys.select("document")), "document", how
    ).select("row.*")
