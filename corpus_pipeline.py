"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. All but the last filter rows and preserve
the schema. Stages read only ``doc_id`` and ``text``, treat null text as empty, and return an empty result for
empty input. ``sf_dir`` holds the labelled ``documents``, their ``labels`` and the ``benchmark``.
"""

from pyspark.sql import DataFrame, SparkSession

from gradestar.llm.corpus import read
from gradestar.llm.decontamination import drop_contaminated
from gradestar.llm.jaccard import JaccardJoin
from gradestar.llm.queries import (
    DECISION_THRESHOLD,
    build_packing_manifest,
    build_quality_model,
    build_toxicity_model,
)
from gradestar.scratch import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Duplicate rows are kept or dropped together."""
    return docs.filter(build_quality_model(spark, sf_dir).score() >= DECISION_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Empty texts are kept; duplicate rows are kept or dropped together."""
    return docs.filter(build_toxicity_model(spark, sf_dir).score() < DECISION_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group. Texts without words are all kept."""
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark passage. Empty texts are kept; duplicate rows are kept or dropped together."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per chunk. An empty text takes one token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's output is written to shared storage and read back."""
    docs = read(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
