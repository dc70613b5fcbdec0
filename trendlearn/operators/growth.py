"""View growth metrics for trending videos.

Input observations have ``country``, ``video_id``, ``day`` and ``views`` columns. A series is all
observations of one video in one country, including duplicates, ordered by day.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendlearn.functions.ratios import growth_ratio
from trendlearn.operators.ordering import (
    median_by_position,
    with_position_presorted,
    materialize_sorted,
    with_position,
)
from trendlearn.operators.trending import filter_not_null
from trendlearn.workspace import materialize

SERIES_KEY = ("country", "video_id")

# Minimum ratio of views between consecutive appearances that counts as a surge.
SURGE_RATIO = 10.0

# Tie-breaker for same-day observations: sort views as text (100 before 9) or numerically.
TieOrder = Literal["text", "numeric"]


def series_order(observations: DataFrame, ties: TieOrder = "text") -> list[Column]:
    """Return the sort keys within a series. Text tie-breaking uses ``views_text`` if present."""
    if ties == "numeric":
        return [F.col("day"), F.col("views")]
    if ties == "text":
        views_col = "views_text" if "views_text" in observations.columns else "views"
        return [F.col("day"), F.col(views_col).cast("string")]
    raise ValueError(f"ties must be 'text' or 'numeric', not {ties!r}")


def first_two_rows(
    observations: DataFrame, sort_keys: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first two rows per series, adding ``place`` and the first row's day and views.

    Spark also applies the limit before the shuffle, so each task shuffles at most two rows per
    series, regardless of its length. ``within`` lists additional window partition columns.
    """
    window = (
        _series_window(*within)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return observations.withColumns(
        {
            "place": F.row_number().over(window),
            "first_day": F.first("day").over(window),
            "first_views": F.first("views").over(window),
        }
    ).filter("place <= 2")


def to_initial_growth(first_two_df: DataFrame) -> DataFrame:
    """Reduce :func:`first_two_rows` output to one growth row per series that has both rows."""
    return first_two_df.filter("place = 2").select(
        *SERIES_KEY,
        "first_day",
        "first_views",
        F.col("day").alias("second_day"),
        F.col("views").alias("second_views"),
        growth_ratio(F.col("first_views"), F.col("views")).alias("ratio"),
    )


def first_two_observations(
    observations: DataFrame, ties: TieOrder = "text"
) -> DataFrame:
    """Return the first two observations of each series and the ``ratio`` of their views."""
    return to_initial_growth(
        first_two_rows(observations, series_order(observations, ties))
    )


def filter_surges(growth_df: DataFrame, min_ratio: float = SURGE_RATIO) -> DataFrame:
    """Keep series whose initial growth ratio is at least ``min_ratio``."""
    return growth_df.filter(F.col("ratio") >= min_ratio).drop("first_day", "second_day")


def materialize_sorted_surges(surges_df: DataFrame) -> DataFrame:
    """Materialize surges sorted by country, then by descending ratio and descending video id."""
    return materialize_sorted(
        surges_df, ["country"], [F.desc("ratio"), F.desc("video_id")]
    )


def with_rank(sorted_df: DataFrame) -> DataFrame:
    """Add a per-country ``rank`` to the result of :func:`materialize_sorted_surges`."""
    ranked_df = with_position_presorted(sorted_df, ["country"])
    return ranked_df.drop("group_size").withColumnRenamed("position", "rank")


def view_growth(
    observations: DataFrame, min_ratio: float = SURGE_RATIO, ties: TieOrder = "text"
) -> DataFrame:
    """Rank the videos in each country that surged between their first two appearances."""
    return with_rank(
        materialize_sorted_surges(
            filter_surges(first_two_observations(observations, ties), min_ratio)
        )
    )


def filter_min_history(observations: DataFrame, min_rows: int = 2) -> DataFrame:
    """Keep observations from series with at least ``min_rows`` rows.

    The short series are materialized first. Joining directly to the aggregate would prevent Spark
    from splitting a skewed series across several tasks.
    """
    short_series_df = (
        observations.groupBy(*SERIES_KEY).count().filter(F.col("count") < min_rows)
    )
    return observations.join(
        materialize(short_series_df, "short-series"), list(SERIES_KEY), "left_anti"
    )


def view_history(observations: DataFrame, min_rows: int = 2) -> DataFrame:
    """Aggregate each series into one row with arrays of its days and views.

    Months are sorted separately to distribute long series across tasks, then concatenated as
    arrays. Row size still grows with series length; use :func:`daily_views` for bounded rows.
    """
    _, tie_break = series_order(observations)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("day", tie_break.alias("tie_break"), "views"))
    )
    month_struct = F.struct(
        "month", F.col("rows.day").alias("day"), F.col("rows.views").alias("views")
    )
    return (
        observations.groupBy(
            "video_id", "country", F.trunc("day", "month").alias("month")
        )
        .agg(sorted_rows.alias("rows"))
        .groupBy("video_id", "country")
        .agg(
            F.sum(F.size("rows")).alias("n"),
            F.sort_array(F.collect_list(month_struct)).alias("parts"),
        )
        .filter(F.col("n") >= min_rows)
        .select(
            *SERIES_KEY,
            "n",
            F.flatten("parts.day").alias("trending_days"),
            F.flatten("parts.views").alias("view_counts"),
        )
    )


def daily_views(observations: DataFrame) -> DataFrame:
    """Return day number, maximum views and ratio to the previous trending day per series and day."""
    window = _series_window().orderBy("day")
    return (
        observations.groupBy(*SERIES_KEY, "day")
        .agg(F.max("views").alias("views"))
        .withColumns(
            {
                "day_no": F.row_number().over(window),
                "ratio": growth_ratio(F.lag("views").over(window), F.col("views")),
            }
        )
    )


def threshold_sweep(growth_df: DataFrame, min_ratios: Sequence[float]) -> DataFrame:
    """Count the series per country whose initial growth meets each threshold in ``min_ratios``."""
    threshold_counts = [
        F.struct(
            F.lit(threshold).alias("min_ratio"),
            _count_surges(threshold).alias("passing"),
        )
        for threshold in min_ratios
    ]
    return (
        filter_not_null(growth_df, "ratio")
        .groupBy("country")
        .agg(
            F.count("*").alias("eligible"),
            F.array(*threshold_counts).alias("thresholds"),
        )
        .select("country", "eligible", F.inline("thresholds"))
        .select("country", "min_ratio", "eligible", "passing")
        .withColumn("share", F.col("passing") / F.col("eligible"))
    )


def growth_by_category(
    observations: DataFrame, min_ratio: float = SURGE_RATIO
) -> DataFrame:
    """Summarise initial growth per country and category; a series counts in all its categories."""
    # The first two rows per category include the first two rows of the whole series, so one scan
    # yields both the ratio and the categories.
    sort_keys = series_order(observations)
    window = (
        _series_window()
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ratio = growth_ratio(
        F.nth_value("views", 1).over(window), F.nth_value("views", 2).over(window)
    )
    ratios_df = (
        first_two_rows(observations, sort_keys, within=["category"])
        .withColumn("ratio", ratio)
        .filter("place = 1")
        .select(*SERIES_KEY, "category", "ratio")
    )
    group_cols = ["country", "category"]
    return (
        with_position(
            filter_not_null(ratios_df, "category", "ratio"),
            group_cols,
            ["ratio", "video_id"],
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("eligible"),
            _count_surges(min_ratio).alias("surged"),
            median_by_position("ratio").alias("median_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
    )


def growth_by_trending_day(
    observations: DataFrame, min_ratio: float = SURGE_RATIO
) -> DataFrame:
    """Summarise day-over-day growth per country and trending day, from the second day onward."""
    ratios_df = filter_not_null(daily_views(observations), "ratio").select(
        *SERIES_KEY, "day_no", "ratio"
    )
    group_cols = ["country", "day_no"]
    return (
        with_position(ratios_df, group_cols, ["ratio", "video_id"])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("videos"),
            median_by_position("ratio").alias("median_ratio"),
            _count_surges(min_ratio).alias("surged"),
        )
    )


def growth_by_overlap(
    observations: DataFrame, min_ratio: float = SURGE_RATIO
) -> DataFrame:
    """Compare the surge rates of single-country and multi-country videos in each country."""
    country_count = F.count_if(F.col("place") == 1).over(Window.partitionBy("video_id"))
    ratios_df = (
        first_two_rows(observations, series_order(observations))
        .withColumn("also_abroad", country_count > 1)
        .filter("place = 2")
        .withColumn("ratio", growth_ratio(F.col("first_views"), F.col("views")))
    )
    return (
        filter_not_null(ratios_df, "ratio")
        .groupBy("country", "also_abroad")
        .agg(F.count("*").alias("eligible"), _count_surges(min_ratio).alias("surged"))
        .withColumn("share", F.col("surged") / F.col("eligible"))
    )


def _series_window(*within: str) -> WindowSpec:
    # Spark's sort compares a prefix of the first key, so put the high-cardinality video_id first.
    return Window.partitionBy("video_id", "country", *within)


def _count_surges(min_ratio: float) -> Column:
    return F.count_if(F.col("ratio") >= min_ratio)
