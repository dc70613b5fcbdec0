"""Shared streaming helpers for query startup, deduplication and running totals.

Each stream has one directory for its checkpoint and tables. Micro-batch N writes version N of each
table using only that batch and earlier versions. Writes are therefore idempotent: a replayed batch
writes the same version again, and restarting a stream on the same directory resumes it without data
loss or duplicates.

Arbitrarily late rows are accepted, so there are no watermarks and state is retained indefinitely.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlearn.session import default_settings, is_local
from trendlearn.sources.versioned import VersionedTable

# Use RocksDB because state outgrows the heap. Changelog checkpointing uploads only each batch's
# changes. Row count tracking is off, as it looks up every key just for progress metrics.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveResult:
    """A streaming query and a ``read`` function that returns its stored result at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the result."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``on_batch`` for each micro-batch.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available input and terminates.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(on_batch)
    )
    spark = stream.sparkSession
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition opens a state store, and 200 are far too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return writer.start()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``keys`` once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all rows of a hot key to one task, whereas an aggregation
    combines them map-side. All rows of a micro-batch share one timestamp, so a key updated by the
    batch is new if and only if its minimum and maximum timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .select(*keys)
    )


def accumulate_totals(
    table: VersionedTable, batch_id: int, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to the previous batch's totals, summing non-key columns by ``keys``."""
    counter_cols = increments.drop(*keys).columns
    return (
        table.snapshot(batch_id - 1)
        .select(*increments.columns)
        .unionByName(increments)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in counter_cols))
    )
