"""Holdout splitting and sampling of labelled training data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradestar.scratch import stage

_RANKS = 2**40


@dataclass(frozen=True)
class HoldoutFold:
    """The documents that are held out from training: those with ``crc32(doc_id) % folds == remainder``."""

    folds: int
    remainder: int

    def held_out(self) -> Column:
        """Return whether the document is in the holdout fold; false if ``doc_id`` is null."""
        return (
            F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.folds
        ).eqNullSafe(self.remainder)

    def training_labels(self, labels_df: DataFrame, label_col: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the rows outside the holdout fold."""
        return labels_df.filter(~self.held_out()).select(
            "doc_id", F.col(label_col).alias("label")
        )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents with their ``label``, ignoring nulls and labels other than 0 or 1."""
    valid_labels_df = labels_df.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    return sample_by_key(docs_df.drop("label"), valid_labels_df, "doc_id", max_rows)


def sample_by_key(
    df: DataFrame, keys_df: DataFrame, join_key: str, max_rows: int
) -> DataFrame:
    """Join ``df`` to the ``max_rows`` rows of ``keys_df`` with the lowest key hashes and stage the result.

    The sample is independent of partitioning. Rows are deduplicated by key, keeping the first in sort order.
    """
    key_hash = F.pmod(F.xxhash64(join_key), F.lit(_RANKS))
    keys_df = keys_df.filter(F.col(join_key).isNotNull())
    # Prefilter by hash to avoid sending ``max_rows`` rows from every task to the final sort.
    approx_key_count = keys_df.agg(F.approx_count_distinct(join_key)).first()[0]
    candidates_df = keys_df.filter(
        key_hash < _RANKS * (2 * max_rows + 100) / max(approx_key_count, 1)
    )
    sampled_keys_df = (
        candidates_df.distinct().orderBy(key_hash, *keys_df.columns).limit(max_rows)
    )
    joined_df = df.join(F.broadcast(sampled_keys_df), join_key)
    return stage(
        joined_df.groupBy(join_key)
        .agg(F.min(F.struct("*")).alias("row"))
        .select("row.*")
    )
