"""Streaming ingestion and aggregation of trending video data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.operators import growth, overlap, trending
from trendlearn.operators.distribution import persisted, spread
from trendlearn.sources import quarantine, trending_csv
from trendlearn.sources.lines import LINE_KEY
from trendlearn.sources.versioned import ChangeLog, VersionedTable
from trendlearn.streaming.core import (
    LiveResult,
    accumulate_totals,
    deduplicate_stream,
    start,
)

# Output table schemas, keyed by subdirectory name.
_SCHEMAS = {
    "rows": (
        "file_id bigint, byte_offset bigint, video_id string, trending_date date, "
        "day_epoch bigint, title string, category string, views bigint, country string"
    ),
    "rejected": "file_id bigint, byte_offset bigint, line string, reason string",
    "ledger": (
        "file_id bigint, n_lines bigint, headers bigint, loaded bigint, rejected bigint, "
        "first_day date, last_day date"
    ),
    "overlap": "category string, total bigint, shared bigint, percentage double",
    "weekly": "week_start date, country string, category string, appearances bigint, videos bigint",
    "leaders": "country string, video_id string, day date, views bigint",
    "surges": (
        "country string, video_id string, first_views bigint, second_views bigint, ratio double, "
        "batch_id bigint"
    ),
}

# Maximum number of video ids to push down to the Parquet reader for data skipping.
_MAX_LOOKUPS = 500


def open_table(spark: SparkSession, folder: str, name: str) -> VersionedTable:
    """Open the named table in a stream's directory."""
    return VersionedTable(spark, f"{folder}/{name}", _SCHEMAS[name])


def ingest_lines(
    lines: DataFrame, folder: str, interval: str | None = None
) -> LiveResult:
    """Parse incoming CSV lines and append them to the ``rows`` and ``rejected`` tables.

    The result is the ``ledger`` audit table, which reconciles the line counts of each file. It is
    committed last, so its counts never include uncommitted data.
    """
    rows_table, rejected_table, ledger_table = (
        open_table(lines.sparkSession, folder, name)
        for name in ("rows", "rejected", "ledger")
    )
    is_valid = F.col("reason").isNull()
    counters = {
        "n_lines": F.lit(1),
        "headers": _indicator(F.col("reason") == quarantine.HEADER),
        "loaded": _indicator(is_valid),
        "rejected": _indicator(F.col("reason") != quarantine.HEADER),
    }
    day = F.when(is_valid, F.col("trending_date"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(
            trending_csv.parse_trending_lines(spread(batch_df, *LINE_KEY))
        ) as parsed_df:
            rows_table.commit(trending_csv.to_typed_rows(parsed_df), batch_id)
            rejected_table.commit(
                quarantine.rejected(parsed_df).hint("rebalance"), batch_id
            )
            previous_totals = ledger_table.snapshot(batch_id - 1)
            increments = parsed_df.withColumns(
                {**counters, "first_day": day, "last_day": day}
            )
            totals = (
                previous_totals.unionByName(increments.select(*previous_totals.columns))
                .groupBy("file_id")
                .agg(
                    *(F.sum(name).alias(name) for name in counters),
                    F.min("first_day").alias("first_day"),
                    F.max("last_day").alias("last_day"),
                )
            )
            ledger_table.commit(totals, batch_id)

    return LiveResult(
        start(lines, folder, process_batch, interval), ledger_table.snapshot
    )


def track_category_overlap(
    videos: DataFrame,
    folder: str,
    interval: str | None = None,
    first: str = overlap.FIRST_COUNTRY,
    second: str = overlap.SECOND_COUNTRY,
) -> LiveResult:
    """Track the video overlap between two countries for each category.

    Distinct videos are counted for the first country, the second, and their union. By
    inclusion-exclusion, the shared count is first + second - either, regardless of arrival order.
    """
    table = open_table(videos.sparkSession, folder, "overlap")
    scope, country = F.col("scope"), F.col("country")
    scopes = F.array(
        F.lit("either"), F.when(country == first, "first").otherwise("second")
    )
    if first == second:
        scopes = F.array(F.lit("first"))
    scoped_df = trending.filter_countries(
        trending.valid_appearances(videos), first, second
    ).withColumn("scope", F.explode(scopes))
    increments = deduplicate_stream(
        scoped_df, ["video_id", "category", "scope"]
    ).select(
        "category",
        _indicator(scope == "first").alias("total"),
        F.when(scope == "either", -1).otherwise(1).alias("shared"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = accumulate_totals(table, batch_id, batch_df, ["category"])
        table.commit(overlap.with_percentage(totals), batch_id)

    query = start(increments, folder, process_batch, interval)
    return LiveResult(query, lambda: table.snapshot().filter("shared > 0"))


def track_weekly_videos(
    videos: DataFrame, folder: str, interval: str | None = None
) -> LiveResult:
    """Track row counts and distinct video counts by week, country and category."""
    table = open_table(videos.sparkSession, folder, "weekly")
    keys = ["week_start", "country", "category"]
    valid_df = trending.with_valid_day(trending.valid_appearances(videos)).withColumn(
        "week_start", F.trunc("day", "week")
    )

    def to_increments(events: DataFrame, **counts: int) -> DataFrame:
        return events.select(
            *keys, *(F.lit(count).alias(name) for name, count in counts.items())
        )

    new_videos = deduplicate_stream(valid_df, ["video_id", *keys])
    increments = to_increments(valid_df, appearances=1, videos=0).unionByName(
        to_increments(new_videos, appearances=0, videos=1)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(accumulate_totals(table, batch_id, batch_df, keys), batch_id)

    return LiveResult(
        start(increments, folder, process_batch, interval), table.snapshot
    )


def track_view_growth(
    videos: DataFrame,
    folder: str,
    interval: str | None = None,
    min_ratio: float = growth.SURGE_RATIO,
    compact_every: int = 32,
) -> LiveResult:
    """Track videos with surging views. Late rows may insert, update or delete an entry.

    The ``leaders`` log stores each row that ranks in the first two of its series on arrival. It is
    sorted by video id, so small batches can skip data for unrelated videos. Series whose first two
    rows change are re-evaluated, and only changed entries are appended to the ``surges`` log, where
    a null ratio is a tombstone. ``compact_every`` is the compaction fan-in of both logs.
    """
    series_key = list(growth.SERIES_KEY)
    spark = videos.sparkSession
    leaders_log = ChangeLog(
        open_table(spark, folder, "leaders"), _sort_by_video, compact_every
    )
    surges_log = ChangeLog(
        open_table(spark, folder, "surges"), _latest_per_series, compact_every
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(
            _filter_to_batch_series(leaders_log.before(batch_id), batch_df)
        ) as stored_df:
            new_df = trending.valid_observations(batch_df).select(
                *stored_df.columns, F.lit(True).alias("new")
            )
            candidates = stored_df.withColumn("new", F.lit(False)).unionByName(new_df)
            sort_cols = [*growth.series_order(candidates), F.col("new")]
            with persisted(
                growth.first_two_rows(candidates, sort_cols)
            ) as first_two_df:
                leaders_log.append(
                    first_two_df.filter("new").select(*stored_df.columns), batch_id
                )
                previous_surges = growth.filter_surges(
                    growth.first_two_observations(stored_df), min_ratio
                )
                current_surges = growth.filter_surges(
                    growth.to_initial_growth(first_two_df), min_ratio
                )
                surges_log.append(
                    _compute_changes(previous_surges, current_surges, batch_id),
                    batch_id,
                )

    def read_current_surges() -> DataFrame:
        return (
            _latest_per_series(surges_log.before())
            .filter("ratio IS NOT NULL")
            .drop("batch_id")
        )

    query = start(
        videos.select(*series_key, "trending_date", "views"),
        folder,
        process_batch,
        interval,
    )
    return LiveResult(query, read_current_surges)


def _filter_to_batch_series(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    video_ids = batch_df.select("video_id").distinct().limit(_MAX_LOOKUPS + 1).collect()
    if len(video_ids) <= _MAX_LOOKUPS:
        stored_df = stored_df.filter(
            F.col("video_id").isin([video_id for (video_id,) in video_ids])
        )
    return stored_df.join(
        batch_df.select(*growth.SERIES_KEY).distinct(),
        list(growth.SERIES_KEY),
        "left_semi",
    )


def _compute_changes(
    previous_df: DataFrame, current_df: DataFrame, batch_id: int
) -> DataFrame:
    deleted_keys = previous_df.select(*growth.SERIES_KEY).join(
        current_df, list(growth.SERIES_KEY), "left_anti"
    )
    changes = current_df.subtract(previous_df).unionByName(
        deleted_keys, allowMissingColumns=True
    )
    return changes.withColumn("batch_id", F.lit(batch_id).cast("long"))


def _sort_by_video(rows: DataFrame) -> DataFrame:
    return rows.orderBy("video_id")


def _latest_per_series(changes: DataFrame) -> DataFrame:
    values = F.struct(*changes.drop(*growth.SERIES_KEY).columns)
    latest_df = changes.groupBy(*growth.SERIES_KEY).agg(
        F.max_by(values, "batch_id").alias("newest")
    )
    return latest_df.select(*growth.SERIES_KEY, "newest.*")


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
