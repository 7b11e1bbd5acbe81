"""Spark session setup for the CLI. Library functions work with any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Packed rows are small but expensive to process, so even small shuffles benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep generated code cached for jobs that run the same plans in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "gradestar", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
