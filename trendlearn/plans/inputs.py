"""Cleaned inputs shared by several queries, as DataFrames and as SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.operators import trending
from trendlearn.operators.distribution import union_all
from trendlearn.sources.lines import DATASETS
from trendlearn.sources.tables import read_table


def read_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trending rows."""
    return read_table(spark, data_dir, "trending_videos")


def read_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trending rows with a non-null country, category and video ID."""
    return trending.valid_appearances(read_videos(spark, data_dir))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trending rows with a non-null country, video ID, day and view count."""
    return trending.valid_observations(read_videos(spark, data_dir))


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all training and test images without validation, tagged with a ``dataset`` column."""
    return union_all(
        read_table(spark, data_dir, f"digit_{name}").select(
            F.lit(name).alias("dataset"), "*"
        )
        for name in DATASETS
    )


STRIP_SQL = "trim({}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

DAY_SQL = rf"""
    CASE WHEN regexp_full_match({STRIP_SQL.format("trending_date")}, '\d\d\.\d\d?\.\d\d?')
    THEN try_strptime('20' || {STRIP_SQL.format("trending_date")}, '%Y.%d.%m')::DATE END
"""

DATED_SQL = f"SELECT * FROM (SELECT *, {DAY_SQL} AS day FROM trending_videos) WHERE day IS NOT NULL"

APPEARANCES_SQL = f"""
    SELECT country, category, video_id, {DAY_SQL} AS day
    FROM trending_videos
    WHERE country IS NOT NULL AND category IS NOT NULL AND video_id IS NOT NULL
"""

OBSERVATIONS_SQL = f"""
    SELECT country, video_id, category, day, views, views::VARCHAR AS views_text
    FROM ({DATED_SQL})
    WHERE country IS NOT NULL AND video_id IS NOT NULL AND views IS NOT NULL
"""

IS_COMPLETE_SQL = """
    coalesce(len(pixels) = 784 AND list_count(pixels) = 784
             AND list_min(pixels) >= 0 AND list_max(pixels) <= 255, false)
"""

IMAGES_SQL = """
    SELECT 'train' AS dataset, * FROM digit_train UNION ALL SELECT 'test', * FROM digit_test
"""

EXAMPLES_SQL = (
    f"SELECT * FROM ({IMAGES_SQL}) WHERE label BETWEEN 0 AND 9 AND {IS_COMPLETE_SQL}"
)
