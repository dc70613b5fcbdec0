"""Checkpoints and intermediate tables on shared storage, where they survive executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from trendlearn.session import default_settings, is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names.

    A session on one machine gets a temporary folder if the setting is missing. On a cluster such
    a folder would be invisible to the other machines, so the setting is required there.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="trendlearn-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory to avoid recomputing it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Clean up shuffle files after each write in this context, without waiting for GC."""
    return default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to the shared directory as a Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has size statistics. A join
    broadcasts it only if it is small, and otherwise splits skewed partitions on the other side.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    with eager_shuffle_cleanup(spark):
        df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
