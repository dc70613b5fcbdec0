"""Approximate aggregations using fixed-size sketches, for data too large to shuffle by video."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlearn.functions.ratios import percentage
from trendlearn.operators.trending import filter_not_null
from trendlearn.session import default_settings
from trendlearn.workspace import checkpoint

# A sketch of 2**14 entries has a relative standard error of about 0.8%.
SKETCH_BITS = 14

# Above this many groups a task falls back to sort-based aggregation. Spark's default of 128 is
# below the usual number of country-category pairs and would make sketches slower than exact counts.
_SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024"
}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def estimate_video_counts(appearances: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Count rows and estimate distinct videos per country and category, with HyperLogLog."""
    video_count = F.hll_sketch_estimate(F.hll_sketch_agg(_video_key(), bits))
    return _aggregate_sketches(
        appearances,
        F.count("*").alias("appearances"),
        video_count.alias("videos_estimate"),
    )


def estimate_overlap(appearances: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate the overlap of all ordered pairs of countries by intersecting theta sketches."""
    sketches = _aggregate_sketches(
        appearances, F.theta_sketch_agg(_video_key(), bits).alias("videos")
    )
    total = F.theta_sketch_estimate("first.videos")
    shared = F.theta_sketch_estimate(
        F.theta_intersection("first.videos", "second.videos")
    )
    return (
        sketches.alias("first")
        .join(sketches.alias("second"), "category")
        .filter(F.col("first.country") != F.col("second.country"))
        .select(
            F.col("first.country").alias("first_country"),
            F.col("second.country").alias("second_country"),
            "category",
            total.alias("total_estimate"),
            F.least(shared, total).alias("shared_estimate"),
        )
        .withColumn(
            "percentage_estimate",
            percentage(F.col("shared_estimate"), F.col("total_estimate")),
        )
    )


def estimate_growth_quantiles(
    initial_growth: DataFrame,
    percentiles: Sequence[int],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate percentiles of the initial growth ratio per country, without a full sort."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("ratio", fractions, accuracy)
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        filter_not_null(initial_growth, "ratio")
        .groupBy("country")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            "country",
            "n",
            F.explode(by_percentile).alias("percentile", "ratio_estimate"),
        )
        .select("country", "percentile", "n", "ratio_estimate")
    )


def _aggregate_sketches(appearances: DataFrame, *aggregates: Column) -> DataFrame:
    """Eagerly aggregate by country and category with a raised sort-based fallback threshold."""
    with default_settings(appearances.sparkSession, _SKETCH_AGGREGATION_SETTINGS):
        return checkpoint(appearances.groupBy("country", "category").agg(*aggregates))


def _video_key() -> Column:
    # Hash the ID because sketches skip empty strings, and an empty ID must still be counted.
    return F.xxhash64("video_id")
