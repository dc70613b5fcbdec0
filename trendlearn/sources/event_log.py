"""Collect task metrics from the Spark event log."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.sources import paths

STEP_PROPERTY = "trendlearn.step"

# Only the fields needed from the stage-submitted and task-end events.
_EVENT_SCHEMA = f"""
    `Stage ID` int,
    `Stage Info` struct<`Stage ID`: int>,
    `Properties` struct<`{STEP_PROPERTY}`: string>,
    `Task Metrics` struct<
        `Executor Run Time`: bigint,
        `Disk Bytes Spilled`: bigint,
        `Input Metrics`: struct<`Bytes Read`: bigint>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>
    >
"""


@contextmanager
def logging_events(spark: SparkSession, folder: str) -> Iterator[None]:
    """Write an event log to ``folder`` for the jobs run in this context.

    ``spark.eventLog.enabled`` only takes effect at application startup, so this attaches an
    ``EventLoggingListener`` directly to the running application.
    """
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        context.applicationId(),
        context.applicationAttemptId(),
        jvm.java.net.URI(paths.make_folder(spark, folder)),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()


@contextmanager
def named_step(spark: SparkSession, step: str) -> Iterator[None]:
    """Tag the stages submitted by this thread so :func:`step_costs` can group them by step."""
    spark.sparkContext.setLocalProperty(STEP_PROPERTY, step)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(STEP_PROPERTY, None)


def step_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate task count, task time and I/O per named step from one application's event log."""
    events = spark.read.schema(_EVENT_SCHEMA).json(folder)
    stages = events.select(
        F.col("`Stage Info`.`Stage ID`").alias("stage"),
        F.col("Properties")[STEP_PROPERTY].alias("step"),
    )
    metrics = F.col("Task Metrics")
    return (
        events.select(F.col("Stage ID").alias("stage"), metrics)
        .join(stages.dropna().distinct(), "stage")
        .groupBy("step")
        .agg(
            F.count(metrics).alias("tasks"),
            (F.sum(metrics["Executor Run Time"]) / 1000).alias("task_seconds"),
            F.sum(metrics["Input Metrics"]["Bytes Read"]).alias("input_bytes"),
            F.sum(metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]).alias(
                "shuffle_bytes"
            ),
            F.sum(metrics["Disk Bytes Spilled"]).alias("spilled_bytes"),
        )
    )
