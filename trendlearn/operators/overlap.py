"""Overlap metrics for the trending lists of different countries.

Each input row is a trending appearance with ``country``, ``category`` and ``video_id`` columns.
Every operator first aggregates per video, so partial aggregation reduces even a heavily skewed
video to a few rows per task before the first shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.functions.ratios import percentage, share_of_group_total
from trendlearn.operators.pairs import count_pairs
from trendlearn.operators.trending import filter_countries

# Default countries to compare.
FIRST_COUNTRY = "GB"
SECOND_COUNTRY = "US"

NEGLIGIBLE_CORRELATION = 1e-9


def count_video_appearances(
    df: DataFrame, first: str, second: str, group_cols: Sequence[str] = ("category",)
) -> DataFrame:
    """Count each video's rows in two countries, as ``first_rows`` and ``second_rows``."""
    return (
        filter_countries(df, first, second)
        .groupBy(*group_cols, "video_id")
        .agg(
            F.count_if(F.col("country") == first).alias("first_rows"),
            F.count_if(F.col("country") == second).alias("second_rows"),
        )
    )


def shared_videos(df: DataFrame, first: str, second: str) -> DataFrame:
    """Return the videos that trend in both countries under the same category."""
    return count_video_appearances(df, first, second).filter(
        "first_rows > 0 AND second_rows > 0"
    )


def with_percentage(counts: DataFrame) -> DataFrame:
    """Add ``shared`` as a ``percentage`` of ``total``."""
    return counts.withColumn("percentage", percentage(F.col("shared"), F.col("total")))


def overlap_by(
    df: DataFrame, first: str, second: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return :func:`overlap_counts` with the overlap percentage."""
    return with_percentage(overlap_counts(df, first, second, group_cols))


def overlap_counts(
    df: DataFrame, first: str, second: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count videos per group in ``first``, and how many are in the same group in ``second``."""
    return (
        count_video_appearances(df, first, second, group_cols)
        .filter("first_rows > 0")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.col("second_rows") > 0).alias("shared"),
        )
    )


def category_overlap(df: DataFrame, first: str, second: str) -> DataFrame:
    """Compute the percentage of each category's videos in ``first`` that also trend in ``second``.

    The metric is asymmetric. Categories with no shared videos are omitted.
    """
    return overlap_by(df, first, second, ["category"]).filter("shared > 0")


def monthly_overlap(dated_df: DataFrame, first: str, second: str) -> DataFrame:
    """Compute the overlap per calendar month and category, including groups with no overlap."""
    monthly_df = dated_df.withColumn("month_start", F.trunc("day", "month"))
    return overlap_by(monthly_df, first, second, ["month_start", "category"])


def overlap_breakdown(df: DataFrame, first: str, second: str) -> DataFrame:
    """Count each category's videos in ``first`` as shared, recategorised or absent in ``second``."""
    is_shared = F.col("second_rows") > 0
    in_second_country = F.col("abroad")
    return (
        count_video_appearances(df, first, second)
        .withColumn("abroad", F.max(is_shared).over(Window.partitionBy("video_id")))
        .filter("first_rows > 0")
        .groupBy("category")
        .agg(
            F.count("*").alias("total"),
            F.count_if(is_shared).alias("shared"),
            F.count_if(in_second_country & ~is_shared).alias("refiled"),
            F.count_if(~in_second_country).alias("absent"),
        )
    )


def category_video_counts(df: DataFrame) -> DataFrame:
    """Count rows and distinct videos per country and category, with the share of country total."""
    return (
        df.groupBy("country", "category")
        .agg(
            F.count("*").alias("appearances"),
            F.count_distinct("video_id").alias("videos"),
        )
        .withColumn("share", share_of_group_total("videos", "country"))
    )


def all_pairs_overlap(df: DataFrame) -> DataFrame:
    """Compute :func:`category_overlap` for every ordered pair of countries in one scan.

    Videos are counted per distinct set of countries before the sets are exploded. Each country's
    self-pair covers all of its videos, which provides the totals.
    """
    first = F.col("first_country")
    second = F.col("second_country")
    total_videos = F.max("shared").over(Window.partitionBy(first, "category"))
    return with_percentage(
        _country_sets(df)
        .groupBy("category", "countries")
        .count()
        .withColumn("first_country", F.explode("countries"))
        .withColumn("second_country", F.explode("countries"))
        .groupBy(first, second, "category")
        .agg(F.sum("count").alias("shared"))
        .select(first, second, "category", total_videos.alias("total"), "shared")
        .filter(first != second)
    )


def country_reach(df: DataFrame) -> DataFrame:
    """Count each category's videos by the number of countries they trend in."""
    return (
        df.groupBy("category", "video_id")
        .agg(F.count_distinct("country").alias("reach"))
        .groupBy("category", "reach")
        .agg(F.count("*").alias("videos"))
        .withColumn("share", share_of_group_total("videos", "category"))
    )


def first_trending_lag(dated_df: DataFrame) -> DataFrame:
    """Compare the first trending dates of shared videos for each pair of countries."""
    first_seen_df = (
        dated_df.groupBy("video_id", "country")
        .agg(F.min("day").alias("day"))
        .groupBy("video_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("country", "day"))).alias("debuts"),
            F.min("day").alias("earliest"),
        )
        .filter(F.size("debuts") > 1)
    )

    # Use offsets from each video's earliest date so videos with different dates can be grouped.
    def to_relative_delay(first_seen: Column) -> Column:
        delay = F.datediff(first_seen["day"], "earliest")
        return F.struct(first_seen["country"].alias("country"), delay.alias("delay"))

    lag = F.col("second.delay") - F.col("first.delay")
    video_count = F.col("count")
    return (
        count_pairs(
            first_seen_df.select(
                F.transform("debuts", to_relative_delay).alias("debuts")
            ),
            "debuts",
        )
        .groupBy(
            F.col("first.country").alias("first_country"),
            F.col("second.country").alias("second_country"),
        )
        .agg(
            F.sum(video_count).alias("videos"),
            F.sum(F.when(lag > 0, video_count).otherwise(0)).alias("first_earlier"),
            F.sum(F.when(lag == 0, video_count).otherwise(0)).alias("same_day"),
            F.sum(F.when(lag < 0, video_count).otherwise(0)).alias("second_earlier"),
            (F.sum(lag * video_count) / F.sum(video_count)).alias("mean_lag_days"),
        )
    )


def category_count_correlation(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of distinct videos per category for each country pair.

    A category missing from a country counts as 0. Sums use exact decimals, so zero variance is
    detected reliably and yields a null correlation.
    """
    # The rollup adds a null-category row for every country. It pairs up countries that have no
    # category in common, without affecting any sum.
    has_category = F.col("category").isNotNull()
    video_count = (
        F.when(has_category, F.col("count")).otherwise(0).cast("decimal(15, 0)")
    )
    country_window = Window.partitionBy("country")
    country_stats = F.struct(
        "country",
        video_count.alias("videos"),
        F.sum(video_count).over(country_window).alias("total"),
        F.sum(video_count * video_count).over(country_window).alias("squares"),
    )
    by_category_df = (
        df.select("country", "category", "video_id")
        .distinct()
        .groupingSets([["country", "category"], ["country"]], "country", "category")
        .count()
        .select("category", country_stats.alias("entry"))
        .groupBy("category")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select(
            "entries",
            F.count("category").over(Window.partitionBy()).alias("categories"),
        )
    )

    def scaled_variance(side: str) -> Column:
        total = F.col(f"{side}.total")
        return F.first(F.col("categories") * F.col(f"{side}.squares") - total * total)

    product = F.col("first.videos") * F.col("second.videos")
    scaled_covariance = F.sum(product * F.col("count") * F.col("categories")) - F.first(
        F.col("first.total") * F.col("second.total")
    )
    correlation = F.try_divide(
        scaled_covariance.cast("double"),
        F.sqrt(scaled_variance("first").cast("double") * scaled_variance("second")),
    )
    return (
        count_pairs(by_category_df, "entries")
        .groupBy(
            F.col("first.country").alias("first_country"),
            F.col("second.country").alias("second_country"),
        )
        .agg(
            F.sum(F.when(product > 0, F.col("count")).otherwise(0)).alias(
                "common_categories"
            ),
            F.when(F.abs(correlation) < NEGLIGIBLE_CORRELATION, 0.0)
            .otherwise(correlation)
            .alias("correlation"),
        )
    )


def _country_sets(df: DataFrame) -> DataFrame:
    return df.groupBy("video_id", "category").agg(
        F.sort_array(F.collect_set("country")).alias("countries")
    )
