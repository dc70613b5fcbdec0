"""Streaming queries that process all available input and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from trendlearn.jobs.tables import run_stream
from trendlearn.plans.classifiers import BAYES_PARAMETERS_SQL
from trendlearn.plans.growth import VIEW_GROWTH_SQL
from trendlearn.plans.inputs import APPEARANCES_SQL
from trendlearn.plans.overlap import CATEGORY_OVERLAP_SQL
from trendlearn.plans.trending_files import PARSED_LINES_SQL
from trendlearn.workspace import scratch_path


def stream_trending_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header, loaded and rejected line counts and the loaded date range for each file."""
    return run_stream(spark, "ingest", data_dir, scratch_path(spark, "live-ingest"))


STREAM_TRENDING_INGEST_SQL = f"""
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (reason = 'header') AS headers,
           count(*) FILTER (reason IS NULL) AS loaded,
           count(*) FILTER (reason <> 'header') AS rejected,
           min(day) FILTER (reason IS NULL) AS first_day,
           max(day) FILTER (reason IS NULL) AS last_day
    FROM ({PARSED_LINES_SQL})
    GROUP BY file_id
"""


def stream_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the overlap of GB with the US per category."""
    return run_stream(spark, "overlap", data_dir, scratch_path(spark, "live-overlap"))


STREAM_CATEGORY_OVERLAP_SQL = CATEGORY_OVERLAP_SQL


def stream_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track videos with tenfold view growth, correcting the results for late-arriving data."""
    return run_stream(spark, "growth", data_dir, scratch_path(spark, "live-growth"))


STREAM_VIEW_GROWTH_SQL = f"SELECT * EXCLUDE (rank) FROM ({VIEW_GROWTH_SQL})"


def stream_weekly_category_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count rows and distinct videos per week, country and category."""
    return run_stream(spark, "weekly", data_dir, scratch_path(spark, "live-weeks"))


STREAM_WEEKLY_CATEGORY_VIDEOS_SQL = f"""
    SELECT date_trunc('week', day)::DATE AS week_start, country, category,
           count(*) AS appearances, count(DISTINCT video_id) AS videos
    FROM ({APPEARANCES_SQL}) WHERE day IS NOT NULL
    GROUP BY ALL
"""


def stream_knn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming test images with a pretrained k-NN classifier."""
    return run_stream(spark, "knn", data_dir, scratch_path(spark, "live-scores"))


def stream_naive_bayes_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the naive Bayes parameters as training images arrive."""
    model = run_stream(
        spark, "naive-bayes", data_dir, scratch_path(spark, "live-bayes")
    )
    return model.withColumnRenamed("feature", "pixel").drop("total")


STREAM_NAIVE_BAYES_UPDATE_SQL = BAYES_PARAMETERS_SQL


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily accuracy per model, deduplicating redelivered rows."""
    return run_stream(spark, "accuracy", data_dir, scratch_path(spark, "live-accuracy"))


STREAM_DAILY_ACCURACY_SQL = """
    SELECT model, make_timestamp(epoch_us(scored_at))::DATE AS scored_day, count(*) AS n,
           count(*) FILTER (prediction = label) AS correct, correct / n AS accuracy
    FROM (SELECT DISTINCT * FROM prediction_log) JOIN sample_classes USING (sample_id)
    WHERE prediction IS NOT NULL AND scored_at IS NOT NULL AND label IS NOT NULL
    GROUP BY model, scored_day
"""
