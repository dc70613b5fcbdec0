"""Prepare images as classifier input with ``sample_id``, ``label`` and ``features`` columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlearn.digits import NUM_CLASSES, MAX_PIXEL, NUM_PIXELS
from trendlearn.functions.ratios import share_of_group_total
from trendlearn.functions.vectors import is_bounded_vector
from trendlearn.operators.ordering import with_position
from trendlearn.workspace import checkpoint


def is_complete(width: int = NUM_PIXELS) -> Column:
    """Check that all of a row's ``pixels`` are present and in range."""
    return is_bounded_vector(F.col("pixels"), width, MAX_PIXEL)


def filter_complete_examples(images: DataFrame, width: int = NUM_PIXELS) -> DataFrame:
    """Keep complete images, regardless of label, and rename ``pixels`` to ``features``."""
    return images.filter(is_complete(width)).withColumnRenamed("pixels", "features")


def usable_examples(images: DataFrame, width: int = NUM_PIXELS) -> DataFrame:
    """Keep complete images with a valid label, for training or evaluation."""
    return filter_complete_examples(
        images.filter(F.col("label").between(0, NUM_CLASSES - 1)), width
    )


def label_distribution(images: DataFrame, width: int = NUM_PIXELS) -> DataFrame:
    """Count total and complete images per ``dataset`` and non-null label, valid or not."""
    return (
        images.filter(F.col("label").isNotNull())
        .groupBy("dataset", "label")
        .agg(F.count("*").alias("n"), F.count_if(is_complete(width)).alias("complete"))
        .withColumn("share", share_of_group_total("n", "dataset"))
    )


def select_lowest_ids(examples: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Select the ``limits[dataset]`` examples with the lowest ids and add a 0-based ``row_id``.

    Only the keys are sorted; join the result back to get the features. A plain ``limit`` would be
    nondeterministic and would move every task's candidate rows into a single partition.
    """
    keys_df = checkpoint(examples.select("dataset", "sample_id", "label"))
    limit = F.map_from_arrays(F.lit(list(limits)), F.lit(list(limits.values())))[
        F.col("dataset")
    ]
    return (
        with_position(keys_df, ["dataset"], ["sample_id"])
        .filter(F.col("position") <= limit)
        .select(*keys_df.columns, (F.col("position") - 1).alias("row_id"))
    )
