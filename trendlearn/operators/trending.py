"""Filters that select the valid rows of the raw trending table for each kind of analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn.functions.dates import parse_trending_date
from trendlearn.operators.distribution import with_columns_once


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``; unlike ``dropna``, allows predicate pushdown."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def filter_countries(df: DataFrame, *countries: str) -> DataFrame:
    """Keep rows whose ``country`` exactly matches one of ``countries``."""
    return df.filter(F.col("country").isin(*countries))


def with_valid_day(videos: DataFrame) -> DataFrame:
    """Parse ``trending_date`` into ``day``, dropping rows with a missing or invalid date."""
    parsed = with_columns_once(videos, day=parse_trending_date(F.col("trending_date")))
    return filter_not_null(parsed, "day")


def valid_appearances(videos: DataFrame) -> DataFrame:
    """Keep rows with a non-null country, category and video ID."""
    return filter_not_null(videos, "country", "category", "video_id")


def valid_observations(videos: DataFrame) -> DataFrame:
    """Keep rows with a country, video ID, view count and valid date, and add ``day``."""
    return with_valid_day(filter_not_null(videos, "country", "video_id", "views"))
