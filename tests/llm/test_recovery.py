"""Check that query results are unchanged when recomputed after executor loss."""

from collections import Counter

import pytest
from pyspark.sql import SparkSession

from gradestar.llm import queries


def lose_executor_storage(spark: SparkSession) -> None:
    """Simulate executor loss by dropping all shuffle output and cached blocks in a local session."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.document_shards,
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, small_dir, query):
    result_df = query(spark, small_dir)
    before = Counter(result_df.collect())
    lose_executor_storage(spark)
    assert before and Counter(result_df.collect()) == before
