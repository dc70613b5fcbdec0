"""Trending streaks and daily view rates per video and country.

Both operators aggregate each series first, so videos with many rows do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.functions.dates import utc_date
from trendlearn.operators.growth import SERIES_KEY
from trendlearn.operators.ordering import median_by_position, with_position
from trendlearn.operators.trending import (
    with_valid_day,
    filter_not_null,
    valid_observations,
)


def find_streaks(videos: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive days on which a video trended in a country.

    ``days_away`` is the gap in days since the previous streak, and is null for the first streak.
    """
    series_window = Window.partitionBy("video_id", "country").orderBy("day")
    day = F.col("day")
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = F.unix_date(day) - F.row_number().over(series_window)
    return (
        with_valid_day(filter_not_null(videos, *SERIES_KEY))
        .groupBy("video_id", "country")
        .agg(F.explode(F.collect_set(day)).alias("day"))
        .withColumn("spell", streak_id)
        .groupBy("video_id", "country", "spell")
        .agg(F.min(day).alias("day"), F.max(day).alias("last_day"))
        .select(
            *SERIES_KEY,
            F.row_number().over(series_window).alias("spell_no"),
            day.alias("first_day"),
            "last_day",
            (F.datediff("last_day", day) + 1).alias("days"),
            (F.datediff(day, F.lag("last_day").over(series_window)) - 1).alias(
                "days_away"
            ),
        )
    )


def compute_view_rates(videos: DataFrame) -> DataFrame:
    """Compute views per day ``before`` and ``during`` trending for each video and country.

    Uses the maximum view count of each day. A series is included only if the video was published
    before its first trending day and also trended on a later day. The ``faster`` flag uses exact
    arithmetic to avoid rounding errors.
    """
    first, last = F.col("first"), F.col("last")
    days_before = F.datediff(first["day"], "release")
    days_during = F.datediff(last["day"], first["day"])
    # Bitwise NOT reverses the sort order, so min() picks the highest views on the earliest day.
    first_views = _to_decimal(F.bitwise_not(first["views"]))
    views_gained = _to_decimal(last["views"]) - first_views
    return (
        valid_observations(filter_not_null(videos, "publish_time"))
        .groupBy("video_id", "country")
        .agg(
            utc_date(F.min("publish_time")).alias("release"),
            F.min(F.struct("day", F.bitwise_not("views").alias("views"))).alias(
                "first"
            ),
            F.max(F.struct("day", "views")).alias("last"),
        )
        .filter((days_before > 0) & (days_during > 0))
        .select(
            *SERIES_KEY,
            (first_views.cast("double") / days_before).alias("before"),
            (views_gained.cast("double") / days_during).alias("during"),
            (views_gained * days_before > first_views * days_during).alias("faster"),
        )
    )


def trending_impact(videos: DataFrame) -> DataFrame:
    """Return eligible and ``faster`` video counts and both median view rates per country."""
    phases = ["before", "during"]
    rates = compute_view_rates(videos).unpivot(
        [*SERIES_KEY, "faster"], phases, "phase", "pace"
    )
    phase_columns = {
        phase: F.when(F.col("phase") == phase, F.col("pace")) for phase in phases
    }
    return (
        with_position(rates, ["country", "phase"], ["pace", "video_id"])
        .withColumns(phase_columns)
        .groupBy("country")
        .agg(
            F.count("before").alias("videos"),
            F.count_if(F.col("faster") & F.col("before").isNotNull()).alias("faster"),
            *(
                median_by_position(phase).alias(f"median_{phase}")
                for phase in phase_columns
            ),
        )
    )


def _to_decimal(views: Column) -> Column:
    return views.cast("decimal(20)")
