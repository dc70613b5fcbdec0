"""Upserts into the daily trending table, which holds the latest row per country, video and day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.operators.trending import with_valid_day, filter_not_null
from trendlearn.sources.versioned import VersionedTable

DAILY_KEY = ("country", "video_id", "trending_day")
DAILY_SCHEMA = (
    "country string, video_id string, trending_day date, "
    "category string, views bigint, received_at timestamp"
)


def open_daily_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table at ``path``; read its current rows with ``partitions()``."""
    return VersionedTable(spark, path, DAILY_SCHEMA)


def upsert_batch(table: VersionedTable, batch_df: DataFrame) -> None:
    """Upsert a batch of raw trending records into the daily table.

    Keep the latest record per key by ``received_at``, breaking ties by highest ``views``, then
    highest ``category``. Taking a maximum makes the upsert idempotent and independent of batch
    order. Only the affected week partitions are read and rewritten, in one atomic commit.
    """
    valid_df = filter_not_null(batch_df, "country", "video_id")
    # Dates span one century, so at most about 5,000 weeks are collected to the driver.
    days_df = _with_trending_day(valid_df.select("trending_date").distinct())
    weeks = {week for (week,) in days_df.select(_week_partition()).distinct().collect()}
    if not weeks:
        return
    existing_df = table.partitions(weeks)
    merged_df = _get_latest_records(
        existing_df.unionByName(
            _with_trending_day(valid_df).select(*existing_df.columns)
        )
    )
    # Rebalance to avoid small files while still splitting large weeks across tasks.
    rebalanced_df = merged_df.withColumn("week", _week_partition()).hint(
        "rebalance", "week"
    )
    table.commit(rebalanced_df, table.last_version() + 1, partition_by="week")


def backfill(table: VersionedTable, history_df: DataFrame, num_batches: int) -> None:
    """Upsert historical records in batches of equal ``received_at`` ranges, oldest first.

    A failure loses only the current batch. Rows with a null timestamp go in the first batch.
    """
    received_ts = F.unix_seconds("received_at")
    min_ts, max_ts = (
        history_df.agg(F.min(received_ts), F.max(received_ts)).fillna(0).first()
    )
    bucket = F.width_bucket(received_ts, F.lit(min_ts), F.lit(max_ts + 1), num_batches)
    for batch_number in range(1, num_batches + 1):
        upsert_batch(
            table, history_df.filter(F.coalesce(bucket, F.lit(1)) == batch_number)
        )


def _with_trending_day(df: DataFrame) -> DataFrame:
    return with_valid_day(df).withColumnRenamed("day", "trending_day")


def _week_partition() -> Column:
    return F.trunc("trending_day", "week").cast("string")


def _get_latest_records(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("video_id", "country", "trending_day")
        .agg(F.max(F.struct("received_at", "views", "category")).alias("newest"))
        .select(*DAILY_KEY, "newest.category", "newest.views", "newest.received_at")
    )
