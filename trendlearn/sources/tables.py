"""Schemas and readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from trendlearn.operators.examples import usable_examples

LINES_SCHEMA = "file_id bigint, byte_offset bigint, line string"
DATASET_LINES_SCHEMA = "file_id bigint, byte_offset bigint, dataset string, line string"
DIGITS_SCHEMA = "sample_id bigint, label int, pixels array<int>"

SCHEMAS = {
    "trending_videos": (
        "video_id string, trending_date string, title string, channel_title string, "
        "category_id bigint, category string, publish_time timestamp, tags string, views bigint, "
        "likes bigint, dislikes bigint, comment_count bigint, description string, "
        "country string, received_at timestamp"
    ),
    "trending_lines": LINES_SCHEMA,
    "digit_lines": DATASET_LINES_SCHEMA,
    "pixel_lines": DATASET_LINES_SCHEMA,
    "label_lines": LINES_SCHEMA,
    "digit_train": DIGITS_SCHEMA,
    "digit_test": DIGITS_SCHEMA,
    "prediction_log": "sample_id bigint, model string, prediction int, scored_at timestamp",
    "sample_classes": "sample_id bigint, label int",
}

# Approximate input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which is either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_digits(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of images from ``path`` without validating the rows."""
    return spark.read.schema(DIGITS_SCHEMA).parquet(path)


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid training images."""
    return usable_examples(read_table(spark, data_dir, "digit_train"))


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid test images."""
    return usable_examples(read_table(spark, data_dir, "digit_test"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that processes each file once, as it arrives."""
    # The file source accepts a single file only through a glob pattern, hence the braces.
    return (
        file_stream(spark)
        .schema(SCHEMAS[name])
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that bounds the micro-batch size and accepts files of any age."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
