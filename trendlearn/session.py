"""Spark session configuration. The CLI builds a session; library callers pass their own."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Joins that must keep every row of a hot key rely on adaptive execution to split skewed partitions.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**21)}


def build_session(app_name: str) -> SparkSession:
    """Get or create a session; the master and executor sizes come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def small_batches(spark: SparkSession) -> AbstractContextManager:
    """Default to 2 MB Arrow batches for actions run in this context.

    Spark's default batch of 10,000 images takes 31 to 63 MB, and a worker holds several at once.
    """
    return default_settings(spark, _SMALL_BATCH_SETTINGS)
