"""Persist intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's JVM and disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp directory."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="gradestar-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_scratch_root(spark)}/gradestar/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame and truncate its lineage, for reuse by several downstream steps."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize the DataFrame like :func:`checkpoint`, but as Parquet to allow column and partition pruning."""
    path = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)
