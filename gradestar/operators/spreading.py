"""Increase parallelism for inputs that are small on disk but expensive to process."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from gradestar.files import SharedPath

# Inputs with more files than this are assumed to be well partitioned, so file sizes are not checked.
_FILE_COUNT_THRESHOLD = 64


def repartition_if_small(
    df: DataFrame, *unique_key: str, megabytes_per_core: int = 32
) -> DataFrame:
    """Repartition a small, skewed input across all cores; return any other input unchanged.

    Parquet can't be split within a row group, so one highly compressed file would be parsed by one task.
    Evenly sized files, and files over ``megabytes_per_core`` per core, have enough splits and skip the shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    # Keep the file list in the JVM to avoid transferring millions of paths for a large table.
    files = df._jdf.inputFiles()
    if len(files) > _FILE_COUNT_THRESHOLD:
        return df
    if files:
        file_sizes = [SharedPath(spark, unquote(file)).size() for file in files]
        needs_repartition = (
            1.5 * sum(file_sizes) / num_cores
            < max(file_sizes)
            < num_cores * megabytes_per_core * 2**20
        )
    else:
        needs_repartition = df.rdd.getNumPartitions() <= num_cores
    return df.repartition(num_cores, *unique_key) if needs_repartition else df


def task_count(checkpointed_df: DataFrame) -> int:
    """Return the task count for an expensive stage: one per partition, and at least one per core."""
    return max(
        checkpointed_df.rdd.getNumPartitions(),
        checkpointed_df.sparkSession.sparkContext.defaultParallelism,
    )
