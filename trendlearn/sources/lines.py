"""Read text files as DataFrames of ``(file_id, byte_offset, line)``.

CSV formats are parsed from these lines rather than with ``spark.read.csv``, so each line is
validated independently, keeps its position even if blank or malformed, and can be quarantined as is.

A path points to text input (a file, folder or glob pattern) or, if it ends in ``.parquet``, to an
archive of lines with these columns.
"""

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlearn.operators.distribution import broadcast_if_small
from trendlearn.operators.ordering import exclusive_prefix_sum
from trendlearn.sources.tables import LINES_SCHEMA, DATASET_LINES_SCHEMA, file_stream

LINE_KEY = ("file_id", "byte_offset")
DATASETS = ("train", "test")


def read_lines(spark: SparkSession, path: str, offsets: bool = True) -> DataFrame:
    """Read the lines under ``path``. Text files get zero-based IDs in sorted path order.

    Computing byte offsets for text files requires a second scan. If line order does not matter,
    pass ``offsets=False`` to scan once and leave the offsets null.
    """
    if _is_parquet(path):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    text_df = spark.read.text(path, lineSep="\n")
    lines = text_df.select(
        _normalize_uri(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_size").alias("file_size"),
        "value",
    )
    if offsets:
        lines = _with_byte_offsets(lines)
    else:
        lines = lines.withColumn("byte_offset", F.lit(None).cast("bigint"))
    return lines.join(_file_ids(text_df), "file_path").select(
        *LINE_KEY, "file_path", _strip_carriage_return()
    )


def read_line_sets(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Read training and test lines into one DataFrame, tagged with a ``dataset`` column.

    Training files get even IDs and test files get odd IDs. To read an archive containing both sets,
    pass it as both paths; its IDs and ``dataset`` values are preserved.
    """
    if train_path == test_path and _is_parquet(train_path):
        return spark.read.schema(DATASET_LINES_SCHEMA).parquet(train_path)
    train, test = (
        read_lines(spark, path).withColumns(
            {"file_id": F.col("file_id") * 2 + parity, "dataset": F.lit(dataset)}
        )
        for parity, (dataset, path) in enumerate(zip(DATASETS, (train_path, test_path)))
    )
    return train.unionByName(test, allowMissingColumns=True)


def require_matching_file_counts(
    spark: SparkSession, path: str, other_path: str
) -> None:
    """Raise ``ValueError`` if two text inputs cannot be paired because their file counts differ."""
    if _is_parquet(path) or _is_parquet(other_path):
        return
    count, other_count = (
        len(spark.read.text(source).inputFiles()) for source in (path, other_path)
    )
    if count != other_count:
        raise ValueError(
            f"Cannot pair {count} files in {path} with {other_count} in {other_path}"
        )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from text files as they arrive in a folder.

    An unbounded set of files cannot be numbered up front, so ``file_id`` is a hash of the path.
    Byte offsets are null.
    """
    return (
        file_stream(spark)
        .text(folder, lineSep="\n")
        .select(
            F.xxhash64("_metadata.file_path").alias("file_id"),
            F.lit(None).cast("bigint").alias("byte_offset"),
            _strip_carriage_return(),
        )
    )


def _strip_carriage_return() -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    value = F.col("value")
    stripped = value.substr(F.lit(1), F.length(value) - 1)
    return F.when(value.endswith("\r"), stripped).otherwise(value).alias("line")


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _normalize_uri(uri: Column) -> Column:
    """Normalize ``file:///a`` to ``file:/a``; Spark uses both forms for URIs without a host."""
    return F.replace(uri, F.lit(":///"), F.lit(":/"))


def _file_ids(text_df: DataFrame) -> DataFrame:
    """Assign IDs from the input file listing so that empty files also get one."""
    paths = sorted(text_df.inputFiles())
    listing = pa.table({"file_id": range(len(paths)), "file_path": paths})
    files = text_df.sparkSession.createDataFrame(
        listing, "file_id bigint, file_path string"
    )
    return broadcast_if_small(
        files.withColumn("file_path", _normalize_uri(F.col("file_path")))
    )


def _with_byte_offsets(lines: DataFrame) -> DataFrame:
    """Add ``byte_offset``: the size of the file's preceding splits plus the offset in the split.

    Only the per-split sizes are shuffled; the lines stay in their input partitions.
    """
    split_key = ["file_path", "split_start"]
    sized_lines = lines.withColumn("size", F.octet_length("value").cast("bigint") + 1)
    # The reader silently strips a byte order mark (BOM). The summed line sizes then fall short of
    # the file size by three bytes, or by two if the file has no trailing newline.
    missing_bytes = F.col("file_size") - F.sum("size").over(
        Window.partitionBy("file_path")
    )
    split_offsets = (
        sized_lines.groupBy(*split_key, "file_size")
        .agg(F.sum("size").alias("size"))
        .select(
            *split_key,
            exclusive_prefix_sum("size", ["file_path"], ["split_start"]).alias(
                "earlier"
            ),
            F.when(missing_bytes.between(2, 3), 3).otherwise(0).alias("mark"),
        )
    )
    offset = F.col("earlier") + F.col("in_split")
    # Mark the UDF nondeterministic to prevent later filters from being pushed down below it.
    offset_udf = F.pandas_udf(_offsets_within_split, "bigint").asNondeterministic()
    return (
        sized_lines.withColumn("in_split", offset_udf(F.xxhash64(*split_key), "size"))
        .join(broadcast_if_small(split_offsets), split_key)
        .withColumn(
            "byte_offset", offset + F.when(offset > 0, F.col("mark")).otherwise(0)
        )
    )


def _offsets_within_split(
    batches: Iterator[tuple[pd.Series, pd.Series]],
) -> Iterator[pd.Series]:
    bytes_read = Counter()
    for split_ids, line_sizes in batches:
        sizes_by_split = line_sizes.groupby(split_ids)
        yield split_ids.map(bytes_read) + sizes_by_split.cumsum() - line_sizes
        bytes_read.update(sizes_by_split.sum().to_dict())
