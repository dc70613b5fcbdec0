"""Queries for video and category overlap between countries' trending lists."""

from pyspark.sql import DataFrame, SparkSession

from trendlearn.operators import overlap, sketches, trending
from trendlearn.operators.overlap import FIRST_COUNTRY, SECOND_COUNTRY
from trendlearn.plans.inputs import (
    DATED_SQL,
    APPEARANCES_SQL,
    read_appearances,
    read_videos,
)

DISTINCT_APPEARANCES_SQL = (
    f"SELECT DISTINCT country, category, video_id FROM ({APPEARANCES_SQL})"
)

OVERLAP_TEMPLATE = """
    WITH listings AS (SELECT DISTINCT country, category, video_id FROM ({sightings}))
    SELECT a.category, count(*) AS total, count(b.video_id) AS shared,
           count(b.video_id) / count(*) * 100 AS percentage
    FROM listings a
    LEFT JOIN listings b
      ON b.country = 'US' AND b.category = a.category AND b.video_id = a.video_id
    WHERE a.country = 'GB'
    GROUP BY a.category
    HAVING count(b.video_id) > 0
"""


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GB videos per category and compute the percentage that also trend in the US."""
    return overlap.category_overlap(
        read_appearances(spark, data_dir), FIRST_COUNTRY, SECOND_COUNTRY
    )


CATEGORY_OVERLAP_SQL = OVERLAP_TEMPLATE.format(sightings=APPEARANCES_SQL)


def shared_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that trend in both GB and the US under the same category."""
    return overlap.shared_videos(
        read_appearances(spark, data_dir), FIRST_COUNTRY, SECOND_COUNTRY
    )


SHARED_VIDEOS_SQL = f"""
    WITH counts AS (
        SELECT country, category, video_id, count(*) AS n FROM ({APPEARANCES_SQL}) GROUP BY ALL
    )
    SELECT category, video_id, a.n AS first_rows, b.n AS second_rows
    FROM counts a JOIN counts b USING (category, video_id)
    WHERE a.country = 'GB' AND b.country = 'US'
"""


def category_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct videos per country and category."""
    return overlap.category_video_counts(read_appearances(spark, data_dir))


CATEGORY_VIDEO_COUNTS_SQL = f"""
    SELECT country, category, count(*) AS appearances, count(DISTINCT video_id) AS videos,
           videos / sum(videos) OVER (PARTITION BY country) AS share
    FROM ({APPEARANCES_SQL})
    GROUP BY country, category
"""


def category_overlap_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category overlap for every ordered pair of countries."""
    return overlap.all_pairs_overlap(read_appearances(spark, data_dir))


CATEGORY_OVERLAP_ALL_PAIRS_SQL = f"""
    WITH listings AS (
        SELECT *, count(*) OVER (PARTITION BY country, category) AS total FROM ({DISTINCT_APPEARANCES_SQL})
    )
    SELECT a.country AS first_country, b.country AS second_country, category, a.total,
           count(*) AS shared, count(*) / a.total * 100 AS percentage
    FROM listings a JOIN listings b USING (category, video_id)
    WHERE a.country <> b.country
    GROUP BY a.country, b.country, category, a.total
"""


def category_overlap_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category overlap of GB with the US for each month."""
    dated = trending.with_valid_day(read_appearances(spark, data_dir))
    return overlap.monthly_overlap(dated, FIRST_COUNTRY, SECOND_COUNTRY)


CATEGORY_OVERLAP_MONTHLY_SQL = f"""
    WITH listings AS (
        SELECT DISTINCT date_trunc('month', day)::DATE AS month_start, country, category, video_id
        FROM ({APPEARANCES_SQL}) WHERE day IS NOT NULL
    )
    SELECT month_start, category, count(*) AS total, count(b.country) AS shared,
           count(b.country) / count(*) * 100 AS percentage
    FROM (SELECT * FROM listings WHERE country = 'GB') a
    LEFT JOIN (SELECT * FROM listings WHERE country = 'US') b
      USING (month_start, category, video_id)
    GROUP BY month_start, category
"""


def category_overlap_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GB videos per category by US status: same category, different category or absent."""
    return overlap.overlap_breakdown(
        read_appearances(spark, data_dir), FIRST_COUNTRY, SECOND_COUNTRY
    )


CATEGORY_OVERLAP_BREAKDOWN_SQL = f"""
    WITH listings AS ({DISTINCT_APPEARANCES_SQL}),
    abroad AS (SELECT * FROM listings WHERE country = 'US'),
    marked AS (
        SELECT category,
               EXISTS (FROM abroad b WHERE b.video_id = a.video_id) AS present,
               EXISTS (FROM abroad b WHERE b.video_id = a.video_id AND b.category = a.category)
                   AS same
        FROM listings a WHERE country = 'GB'
    )
    SELECT category, count(*) AS total, count(*) FILTER (same) AS shared,
           count(*) FILTER (present AND NOT same) AS refiled,
           count(*) FILTER (NOT present) AS absent
    FROM marked GROUP BY category
"""


def country_category_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of per-category video counts for each pair of countries."""
    return overlap.category_count_correlation(read_appearances(spark, data_dir))


COUNTRY_CATEGORY_CORRELATION_SQL = f"""
    WITH counts AS (SELECT country, category, count(*) AS n FROM ({DISTINCT_APPEARANCES_SQL}) GROUP BY ALL),
    slots AS (
        SELECT country, unnest((SELECT list(DISTINCT category) FROM counts)) AS category
        FROM (SELECT DISTINCT country FROM counts)
    ),
    profiles AS (
        SELECT country, category, coalesce(n, 0) AS n
        FROM slots LEFT JOIN counts USING (country, category)
    )
    SELECT a.country AS first_country, b.country AS second_country,
           count(*) FILTER (a.n > 0 AND b.n > 0) AS common_categories,
           CASE WHEN min(a.n) = max(a.n) OR min(b.n) = max(b.n) THEN NULL
                WHEN abs(corr(a.n, b.n)) < 1e-9 THEN 0
                ELSE corr(a.n, b.n) END AS correlation
    FROM profiles a JOIN profiles b USING (category)
    WHERE a.country < b.country
    GROUP BY a.country, b.country
"""


def video_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos per category by the number of countries they trend in."""
    return overlap.country_reach(read_appearances(spark, data_dir))


VIDEO_COUNTRY_REACH_SQL = f"""
    SELECT category, reach, count(*) AS videos,
           videos / sum(videos) OVER (PARTITION BY category) AS share
    FROM (SELECT category, video_id, count(*) AS reach FROM ({DISTINCT_APPEARANCES_SQL}) GROUP BY ALL)
    GROUP BY category, reach
"""


def cross_country_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country pair, report where shared videos trend first and the mean lag in days."""
    videos = trending.filter_not_null(
        read_videos(spark, data_dir), "country", "video_id"
    )
    return overlap.first_trending_lag(trending.with_valid_day(videos))


CROSS_COUNTRY_LAG_SQL = f"""
    WITH debuts AS (SELECT country, video_id, min(day) AS day FROM ({DATED_SQL}) GROUP BY ALL)
    SELECT a.country AS first_country, b.country AS second_country, count(*) AS videos,
           count(*) FILTER (a.day < b.day) AS first_earlier,
           count(*) FILTER (a.day = b.day) AS same_day,
           count(*) FILTER (a.day > b.day) AS second_earlier,
           avg(b.day - a.day) AS mean_lag_days
    FROM debuts a JOIN debuts b USING (video_id)
    WHERE a.country < b.country
    GROUP BY a.country, b.country
"""


def approx_category_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate :func:`category_video_counts`, shuffling only sketches."""
    return sketches.estimate_video_counts(read_appearances(spark, data_dir))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate :func:`category_overlap_all_pairs`, shuffling only sketches."""
    return sketches.estimate_overlap(read_appearances(spark, data_dir))
