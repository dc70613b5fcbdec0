"""Queries that measure the view growth of trending videos."""

from pyspark.sql import DataFrame, SparkSession

from trendlearn.jobs.tables import run_trending_impact
from trendlearn.operators import growth, sketches, stays
from trendlearn.plans.inputs import (
    DATED_SQL,
    OBSERVATIONS_SQL,
    read_observations,
    read_videos,
)
from trendlearn.workspace import scratch_path

GROWTH_THRESHOLDS = (2, 5, 10, 20, 100)
GROWTH_PERCENTILES = (50, 90, 99)

INITIAL_GROWTH_TEMPLATE = """
    SELECT *, second_views / nullif(first_views, 0) AS ratio
    FROM (
        SELECT country, video_id, day AS first_day, views AS first_views,
               lead(day) OVER series AS second_day, lead(views) OVER series AS second_views
        FROM ({observations})
        WINDOW series AS (PARTITION BY country, video_id ORDER BY day, {ties})
        QUALIFY row_number() OVER series = 1
    )
    WHERE second_day IS NOT NULL
"""

RANKED_SURGES_TEMPLATE = """
    SELECT country, video_id, first_views, second_views, ratio,
           row_number() OVER (PARTITION BY country ORDER BY ratio DESC, video_id DESC) AS rank
    FROM ({openings})
    WHERE ratio >= 10
"""


def first_two_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two observations per video and country, with their growth ratio."""
    return growth.first_two_observations(read_observations(spark, data_dir))


FIRST_TWO_OBSERVATIONS_SQL = INITIAL_GROWTH_TEMPLATE.format(
    observations=OBSERVATIONS_SQL, ties="views_text"
)
RATIOS_SQL = f"SELECT * FROM ({FIRST_TWO_OBSERVATIONS_SQL}) WHERE ratio IS NOT NULL"


def view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank videos with an initial growth ratio of at least 10 within each country."""
    return growth.view_growth(read_observations(spark, data_dir))


VIEW_GROWTH_SQL = RANKED_SURGES_TEMPLATE.format(openings=FIRST_TWO_OBSERVATIONS_SQL)


def view_growth_numeric_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`view_growth`, breaking same-day ties by numeric view count."""
    return growth.view_growth(read_observations(spark, data_dir), ties="numeric")


VIEW_GROWTH_NUMERIC_TIES_SQL = RANKED_SURGES_TEMPLATE.format(
    openings=INITIAL_GROWTH_TEMPLATE.format(observations=OBSERVATIONS_SQL, ties="views")
)


def view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect days and views into arrays for each video observed at least twice in a country."""
    return growth.view_history(read_observations(spark, data_dir))


VIEW_HISTORY_SQL = f"""
    SELECT country, video_id, count(*) AS n,
           list(day ORDER BY day, views_text) AS trending_days,
           list(views ORDER BY day, views_text) AS view_counts
    FROM ({OBSERVATIONS_SQL})
    GROUP BY country, video_id
    HAVING count(*) >= 2
"""


def daily_growth_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum view count and growth ratio per video, country and trending day."""
    return growth.daily_views(read_observations(spark, data_dir))


DAILY_GROWTH_RATIOS_SQL = f"""
    SELECT *, (row_number() OVER series)::INT AS day_no,
           views / nullif(lag(views) OVER series, 0) AS ratio
    FROM (SELECT country, video_id, day, max(views) AS views FROM ({OBSERVATIONS_SQL}) GROUP BY ALL)
    WINDOW series AS (PARTITION BY country, video_id ORDER BY day)
"""


def growth_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos per country that meet each of several surge thresholds."""
    return growth.threshold_sweep(
        first_two_observations(spark, data_dir), GROWTH_THRESHOLDS
    )


GROWTH_THRESHOLD_SWEEP_SQL = f"""
    SELECT country, min_ratio, count(*) AS eligible,
           count(*) FILTER (ratio >= min_ratio) AS "passing", "passing" / eligible AS share
    FROM (SELECT *, unnest([2, 5, 10, 20, 100]) AS min_ratio FROM ({RATIOS_SQL}))
    GROUP BY country, min_ratio
"""


def growth_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate initial view growth by country and category."""
    return growth.growth_by_category(read_observations(spark, data_dir))


GROWTH_BY_CATEGORY_SQL = f"""
    SELECT country, category, count(*) AS eligible, count(*) FILTER (ratio >= 10) AS surged,
           median(ratio) AS median_ratio, max(ratio) AS max_ratio
    FROM ({RATIOS_SQL})
    JOIN (SELECT DISTINCT country, video_id, category FROM ({OBSERVATIONS_SQL}))
      USING (country, video_id)
    WHERE category IS NOT NULL
    GROUP BY country, category
"""


def growth_by_trending_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate view growth by country and trending day number, to show how it decays."""
    return growth.growth_by_trending_day(read_observations(spark, data_dir))


GROWTH_BY_TRENDING_DAY_SQL = f"""
    SELECT country, day_no, count(*) AS videos, median(ratio) AS median_ratio,
           count(*) FILTER (ratio >= 10) AS surged
    FROM ({DAILY_GROWTH_RATIOS_SQL})
    WHERE ratio IS NOT NULL
    GROUP BY country, day_no
"""


def growth_by_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the surge rates of videos that trend in multiple countries and in only one."""
    return growth.growth_by_overlap(read_observations(spark, data_dir))


GROWTH_BY_OVERLAP_SQL = f"""
    SELECT country, also_abroad, count(*) AS eligible, count(*) FILTER (ratio >= 10) AS surged,
           surged / eligible AS share
    FROM ({RATIOS_SQL})
    JOIN (
        SELECT video_id, count(DISTINCT country) > 1 AS also_abroad
        FROM ({OBSERVATIONS_SQL}) GROUP BY video_id
    ) USING (video_id)
    GROUP BY country, also_abroad
"""


def approx_growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate growth ratio percentiles per country, to show how unusual a tenfold increase is."""
    initial_growth = first_two_observations(spark, data_dir)
    return sketches.estimate_growth_quantiles(initial_growth, GROWTH_PERCENTILES)


def trending_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trending streak per video and country, with the days since the previous one."""
    return stays.find_streaks(read_videos(spark, data_dir))


TRENDING_SPELLS_SQL = f"""
    WITH days AS (
        SELECT *, day - lag(day) OVER (PARTITION BY country, video_id ORDER BY day) - 1 AS away
        FROM (SELECT DISTINCT country, video_id, day FROM ({DATED_SQL}))
        WHERE country IS NOT NULL AND video_id IS NOT NULL
    ),
    numbered AS (
        SELECT *, count(*) FILTER (away IS DISTINCT FROM 0)
                  OVER (PARTITION BY country, video_id ORDER BY day) AS spell_no
        FROM days
    )
    SELECT country, video_id, spell_no::INT AS spell_no, min(day) AS first_day,
           max(day) AS last_day, count(*)::INT AS days, nullif(max(away), 0)::INT AS days_away
    FROM numbered GROUP BY ALL
"""


def trending_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily view rates before and during trending, per country."""
    return run_trending_impact(spark, data_dir, scratch_path(spark, "impact"))


TRENDING_IMPACT_JOB_SQL = f"""
    WITH days AS (
        SELECT country, video_id, day, max(views)::HUGEINT AS views, min(publish_time) AS published
        FROM ({DATED_SQL})
        WHERE country IS NOT NULL AND video_id IS NOT NULL
          AND views IS NOT NULL AND publish_time IS NOT NULL
        GROUP BY ALL
    ),
    series AS (
        SELECT country, arg_min(views, day) AS start, arg_max(views, day) - start AS gain,
               min(day) - make_timestamp(epoch_us(min(published)))::DATE AS waited,
               max(day) - min(day) AS stayed
        FROM days GROUP BY country, video_id
    )
    SELECT country, count(*) AS videos, count(*) FILTER (gain * waited > start * stayed) AS faster,
           median(start / waited) AS median_before, median(gain / stayed) AS median_during
    FROM series WHERE waited > 0 AND stayed > 0 GROUP BY country
"""
