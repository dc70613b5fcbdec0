"""Multinomial naive Bayes with additive smoothing.

The sufficient statistics are the class totals, ``(label, feature, n, total)``: the example count
and per-feature sum for each label. Totals are additive across datasets, so a model can be updated
incrementally or refitted with different smoothing without rescanning the data.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.digits import NUM_PIXELS, SMOOTHING
from trendlearn.kernels.arrays import to_lists, to_matrix
from trendlearn.models.linear import LinearClassifier
from trendlearn.session import small_batches


def class_totals(df: DataFrame) -> DataFrame:
    """Aggregate example counts and feature sums by label. Features must be non-negative."""
    return (
        df.select("label", "features")
        .mapInArrow(_batch_totals, "label int, n bigint, totals array<double>")
        .select("label", "n", F.posexplode("totals").alias("feature", "total"))
        .groupBy("label", "feature")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )


def with_parameters(totals_df: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Add smoothed ``log_prior`` and ``log_theta`` columns to the class totals."""
    if smoothing <= 0:
        raise ValueError(f"smoothing must be positive, not {smoothing}")
    count = F.col("n") + float(smoothing)
    total = F.col("total") + float(smoothing)
    return totals_df.withColumns(
        {
            "log_prior": F.log(
                count / F.sum(count).over(Window.partitionBy("feature"))
            ),
            "log_theta": F.log(total / F.sum(total).over(Window.partitionBy("label"))),
        }
    )


def to_classifier(params_df: DataFrame, width: int = NUM_PIXELS) -> LinearClassifier:
    """Collect the parameters (one row per label and feature) into a classifier."""
    with small_batches(params_df.sparkSession):
        table = params_df.select("label", "feature", "log_prior", "log_theta").toArrow()
    table = table.sort_by([("label", "ascending"), ("feature", "ascending")])
    return LinearClassifier(
        labels=table["label"].to_numpy()[::width],
        weights=table["log_theta"].to_numpy().reshape(-1, width),
        bias=table["log_prior"].to_numpy()[::width],
    )


def fit_naive_bayes(
    df: DataFrame, width: int = NUM_PIXELS, smoothing: float = SMOOTHING
) -> LinearClassifier:
    """Fit a naive Bayes classifier for the labels present in ``df``."""
    return to_classifier(with_parameters(class_totals(df), smoothing), width)


def _batch_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to one row per label, so that only those rows are exploded."""
    for batch in batches:
        features, labels = to_matrix(batch["features"]), batch["label"].to_numpy()
        if not features.min() >= 0:
            raise ValueError("Naive Bayes needs features that are not negative")
        classes, counts = np.unique(labels, return_counts=True)
        totals = np.stack(
            [features[labels == label].sum(axis=0, dtype=float) for label in classes]
        )
        yield pa.record_batch(
            {"label": classes, "n": counts, "totals": to_lists(totals)}
        )
