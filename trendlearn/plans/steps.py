"""Intermediate job steps exposed as standalone queries for debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.digits import KNN_DIMENSION
from trendlearn.functions import dates, text, vectors
from trendlearn.models.naive_bayes import class_totals
from trendlearn.models.pca import fit_components
from trendlearn.operators import examples, growth, overlap, trending
from trendlearn.operators.distribution import spread
from trendlearn.operators.overlap import FIRST_COUNTRY, SECOND_COUNTRY
from trendlearn.plans import inputs
from trendlearn.plans.digit_files import LINE_PAIRS_SQL
from trendlearn.plans.growth import VIEW_GROWTH_SQL
from trendlearn.plans.overlap import CATEGORY_OVERLAP_SQL, SHARED_VIDEOS_SQL
from trendlearn.plans.trending_files import PARSED_LINES_SQL
from trendlearn.sources import matrix_csv, quarantine
from trendlearn.sources.lines import LINE_KEY
from trendlearn.sources.split_files import SplitFiles
from trendlearn.sources.tables import read_table, read_test, read_train
from trendlearn.sources.trending_csv import parse_trending_lines

KEY_FIELDS = ("video_id", "trending_date", "category", "country")
ENGAGEMENT_COUNTS = ("views", "likes", "dislikes", "comment_count")


def line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per trending file by parse outcome: valid, header or rejection reason."""
    outcome = F.coalesce("reason", F.lit("valid")).alias("outcome")
    return (
        _parsed_lines(spark, data_dir)
        .groupBy("file_id", outcome)
        .agg(F.count("*").alias("n"))
    )


LINE_OUTCOMES_SQL = f"""
    SELECT file_id, coalesce(reason, 'valid') AS outcome, count(*) AS n
    FROM ({PARSED_LINES_SQL}) GROUP BY ALL
"""


def data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file ID and byte offset of each non-header trending line."""
    is_header = F.col("reason").eqNullSafe(quarantine.HEADER)
    return _parsed_lines(spark, data_dir).filter(~is_header).select(*LINE_KEY)


DATA_LINES_SQL = f"""
    SELECT file_id, byte_offset FROM ({PARSED_LINES_SQL}) WHERE reason IS DISTINCT FROM 'header'
"""


def stripped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key fields of each trending row with surrounding whitespace stripped."""
    stripped = (text.strip(F.col(name)).alias(name) for name in KEY_FIELDS)
    return inputs.read_videos(spark, data_dir).select(*stripped)


STRIPPED_KEYS_SQL = f"""
    SELECT {", ".join(inputs.STRIP_SQL.format(name) + " AS " + name for name in KEY_FIELDS)}
    FROM trending_videos
"""


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct trending date string, its row count and parsed day (null if invalid)."""
    return (
        inputs.read_videos(spark, data_dir)
        .groupBy("trending_date")
        .agg(F.count("*").alias("n"))
        .withColumn("day", dates.parse_trending_date(F.col("trending_date")))
    )


DATE_READINGS_SQL = f"""
    SELECT trending_date, count(*) AS n, {inputs.DAY_SQL} AS day
    FROM trending_videos GROUP BY trending_date
"""


def day_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trending day with its row count and its UTC midnight in epoch seconds."""
    return (
        trending.filter_not_null(date_readings(spark, data_dir), "day")
        .groupBy("day")
        .agg(F.sum("n").alias("n"))
        .withColumn("day_epoch", dates.date_to_epoch(F.col("day")))
    )


DAY_EPOCHS_SQL = f"""
    SELECT day, count(*) AS n, (day - DATE '1970-01-01') * 86400 AS day_epoch
    FROM ({inputs.DATED_SQL}) GROUP BY day
"""


def first_country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap, step 1: filter the trending rows to GB."""
    videos = trending.filter_countries(
        inputs.read_videos(spark, data_dir), FIRST_COUNTRY
    )
    return videos.select(*KEY_FIELDS, "views")


FIRST_COUNTRY_ROWS_SQL = """
    SELECT video_id, trending_date, category, country, views
    FROM trending_videos WHERE country = 'GB'
"""


def category_video_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap, step 2: select the category and video ID from the GB rows that have both."""
    return trending.valid_appearances(first_country_rows(spark, data_dir)).select(
        "category", "video_id"
    )


CATEGORY_VIDEO_PAIRS_SQL = f"""
    SELECT category, video_id FROM ({inputs.APPEARANCES_SQL}) WHERE country = 'GB'
"""


def distinct_category_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap, step 3: deduplicate the (category, video ID) pairs."""
    return category_video_pairs(spark, data_dir).distinct()


DISTINCT_CATEGORY_VIDEOS_SQL = f"SELECT DISTINCT * FROM ({CATEGORY_VIDEO_PAIRS_SQL})"


def videos_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap, step 4: count the GB videos in each category."""
    pairs = distinct_category_videos(spark, data_dir)
    return pairs.groupBy("category").agg(F.count("*").alias("total"))


VIDEOS_BY_CATEGORY_SQL = f"""
    SELECT category, count(*) AS total FROM ({DISTINCT_CATEGORY_VIDEOS_SQL}) GROUP BY category
"""


def common_category_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap, step 5: keep the pairs that also occur in the US."""
    appearances = inputs.read_appearances(spark, data_dir)
    shared = overlap.shared_videos(appearances, FIRST_COUNTRY, SECOND_COUNTRY)
    return shared.select("category", "video_id")


COMMON_CATEGORY_VIDEOS_SQL = f"SELECT category, video_id FROM ({SHARED_VIDEOS_SQL})"


def joined_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap, step 6: count total and shared videos for categories with any shared video."""
    appearances = inputs.read_appearances(spark, data_dir)
    counts = overlap.overlap_counts(
        appearances, FIRST_COUNTRY, SECOND_COUNTRY, ["category"]
    )
    return counts.filter("shared > 0")


JOINED_CATEGORY_COUNTS_SQL = (
    f"SELECT category, total, shared FROM ({CATEGORY_OVERLAP_SQL})"
)


def overlap_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap, step 7: compute the shared videos as a percentage of the total."""
    return overlap.with_percentage(joined_category_counts(spark, data_dir))


OVERLAP_PERCENTAGES_SQL = CATEGORY_OVERLAP_SQL


def view_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth, step 1: select the series key, day and views from the rows that have them."""
    return inputs.read_observations(spark, data_dir).select(
        *growth.SERIES_KEY, "day", "views"
    )


VIEW_OBSERVATIONS_SQL = (
    f"SELECT country, video_id, day, views FROM ({inputs.OBSERVATIONS_SQL})"
)


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth, step 2: keep the rows of series with at least two observations."""
    return growth.filter_min_history(view_observations(spark, data_dir))


REPEATED_OBSERVATIONS_SQL = f"""
    {VIEW_OBSERVATIONS_SQL} QUALIFY count(*) OVER (PARTITION BY country, video_id) >= 2
"""


def surging_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth, step 3: return unranked series whose first two observations show tenfold growth."""
    return growth.filter_surges(
        growth.first_two_observations(view_observations(spark, data_dir))
    )


SURGING_SERIES_SQL = f"SELECT * EXCLUDE (rank) FROM ({VIEW_GROWTH_SQL})"


def label_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pixel lines to labels by position; invalid or missing labels are null."""
    lines = (
        read_table(spark, data_dir, name) for name in ("pixel_lines", "label_lines")
    )
    return SplitFiles(*lines).alignment()


LABEL_ALIGNMENT_SQL = (
    f"SELECT file_id, line_no, byte_offset, label FROM ({LINE_PAIRS_SQL})"
)


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each valid label to double, as Spark's estimators and evaluators expect."""
    labels = matrix_csv.parse_label_lines(read_table(spark, data_dir, "label_lines"))
    return quarantine.filter_valid_lines(labels).withColumn(
        "label", F.col("label").cast("double")
    )


LABEL_VALUES_SQL = """
    SELECT file_id, byte_offset, TRY_CAST(line AS DOUBLE) AS label
    FROM label_lines WHERE regexp_full_match(line, '0*[0-9]')
"""


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, label and features of each valid training and test image."""
    return examples.usable_examples(inputs.read_images(spark, data_dir))


LABELED_EXAMPLES_SQL = (
    f"SELECT * RENAME (pixels AS features) FROM ({inputs.EXAMPLES_SQL})"
)


def scored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct labels of the valid test images."""
    return read_test(spark, data_dir).select("label").distinct().orderBy("label")


SCORED_LABELS_SQL = (
    f"SELECT DISTINCT label FROM ({inputs.EXAMPLES_SQL}) WHERE dataset = 'test'"
)


def engagement_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each row's four engagement counts into ``features``; set ``reason`` on failure."""
    features, reason = vectors.try_assemble(*ENGAGEMENT_COUNTS)
    videos = inputs.read_videos(spark, data_dir)
    return videos.select(
        *KEY_FIELDS, features.alias("features"), reason.alias("reason")
    )


ENGAGEMENT_VECTORS_SQL = """
    SELECT video_id, trending_date, category, country,
           CASE WHEN reason IS NULL
                THEN [views, likes, dislikes, comment_count]::DOUBLE[] END AS features,
           reason
    FROM (
        SELECT *, 'Feature ' || CASE WHEN views IS NULL THEN 'views'
                                     WHEN likes IS NULL THEN 'likes'
                                     WHEN dislikes IS NULL THEN 'dislikes'
                                     WHEN comment_count IS NULL THEN 'comment_count'
                                END || ' is null' AS reason
        FROM trending_videos
    )
"""


def clamped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project test images onto 50 components and clamp negative values to 0 for naive Bayes."""
    components = fit_components(read_train(spark, data_dir), KNN_DIMENSION)
    projected = components.project(read_test(spark, data_dir))
    return projected.withColumn("features", vectors.clamp_negative(F.col("features")))


def class_mean_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean distance from each test image to its class's mean training image."""
    feature_mean = F.struct("feature", (F.col("total") / F.col("n")).alias("mean"))
    means = (
        class_totals(read_train(spark, data_dir))
        .groupBy("label")
        .agg(F.sort_array(F.collect_list(feature_mean))["mean"].alias("mean"))
    )
    distance = vectors.euclidean_distance(F.col("features"), F.col("mean"))
    # Valid labels are 0 to 9, so there are at most ten means to broadcast.
    return (
        spread(read_test(spark, data_dir), "sample_id")
        .join(F.broadcast(means), "label")
        .select("sample_id", "label", distance.alias("distance"))
    )


CLASS_MEAN_DISTANCES_SQL = f"""
    WITH cells AS (
        SELECT dataset, sample_id, label, unnest(range(784)) AS pixel, unnest(pixels) AS value
        FROM ({inputs.EXAMPLES_SQL})
    )
    SELECT sample_id, label, sqrt(sum((value - mean) ^ 2)) AS distance
    FROM cells
    JOIN (SELECT label, pixel, avg(value) AS mean FROM cells WHERE dataset = 'train' GROUP BY ALL)
      USING (label, pixel)
    WHERE dataset = 'test'
    GROUP BY sample_id, label
"""


def _parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_trending_lines(
        spread(read_table(spark, data_dir, "trending_lines"), *LINE_KEY)
    )
