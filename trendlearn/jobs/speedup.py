"""Compare k-NN benchmark runs across Spark submissions.

A running application cannot change its executor count or cores per executor, so each allocation
needs a separate submission. All submissions append their metrics to a shared table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_WORKLOAD_COLUMNS = ("train_rows", "n", "d", "k")
_RESOURCE_COLUMNS = ("executors", "cores", "parallelism")


def record_runs(runs: DataFrame, table_path: str) -> None:
    """Append ``costs.benchmark_knn`` results to the table, tagged with the application ID."""
    app_id = F.lit(runs.sparkSession.sparkContext.applicationId)
    tagged_runs = runs.withColumns(
        {"submission": app_id, "recorded_at": F.current_timestamp()}
    )
    tagged_runs.coalesce(1).write.parquet(table_path, mode="append")


def speedup_report(spark: SparkSession, table_path: str) -> DataFrame:
    """Compare median runtime and I/O across resource configurations for each workload.

    ``slots`` is the maximum number of concurrent tasks. The configuration with the fewest slots is
    the baseline for ``speedup`` and ``io_ratio``. ``efficiency`` is the speedup divided by the
    ratio of slots to baseline slots.
    """
    io_bytes = F.col("input_bytes") + F.col("shuffle_bytes") + F.col("spilled_bytes")
    run_metrics = F.struct("slots", *_RESOURCE_COLUMNS, "seconds", "io_bytes")
    baseline = F.min(run_metrics).over(Window.partitionBy(*_WORKLOAD_COLUMNS))
    speedup = F.try_divide(baseline["seconds"], "seconds")
    return (
        spark.read.parquet(table_path)
        .groupBy(*_WORKLOAD_COLUMNS, *_RESOURCE_COLUMNS)
        .agg(
            F.count_distinct("submission").alias("submissions"),
            F.median("seconds").alias("seconds"),
            F.median(io_bytes).alias("io_bytes"),
        )
        .withColumn(
            "slots", F.least(F.col("executors") * F.col("cores"), "parallelism")
        )
        .withColumns(
            {
                "speedup": speedup,
                "efficiency": speedup * baseline["slots"] / F.col("slots"),
                "io_ratio": F.try_divide("io_bytes", baseline["io_bytes"]),
            }
        )
    )
