"""Streaming inference, incremental training and accuracy monitoring for digit classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn.digits import NUM_PIXELS, SMOOTHING
from trendlearn.functions.dates import utc_date
from trendlearn.models import naive_bayes
from trendlearn.models.classifiers import Predictor
from trendlearn.operators import examples, metrics
from trendlearn.operators.distribution import persisted
from trendlearn.operators.prediction_log import log_confusion_counts
from trendlearn.sources.versioned import VersionedTable
from trendlearn.streaming.core import (
    LiveResult,
    accumulate_totals,
    deduplicate_stream,
    start,
)

_PREDICTIONS_SCHEMA = "sample_id bigint, prediction int"
_MODEL_SCHEMA = (
    "label int, feature int, n bigint, total double, log_prior double, log_theta double"
)
_ACCURACY_SCHEMA = (
    "model string, scored_day date, n bigint, correct bigint, accuracy double"
)


def score_images(
    images: DataFrame,
    predict: Predictor,
    folder: str,
    interval: str | None = None,
    width: int = NUM_PIXELS,
) -> LiveResult:
    """Append a trained classifier's prediction for each incoming image, null for invalid images."""
    table = VersionedTable(
        images.sparkSession, f"{folder}/predictions", _PREDICTIONS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = predict(examples.filter_complete_examples(batch_df, width)).select(
            "sample_id", "prediction"
        )
        invalid_df = batch_df.filter(~examples.is_complete(width)).select("sample_id")
        table.commit(
            scored_df.unionByName(invalid_df, allowMissingColumns=True), batch_id
        )

    query = start(images.select("sample_id", "pixels"), folder, process_batch, interval)
    return LiveResult(query, table.appended)


def update_naive_bayes(
    images: DataFrame,
    folder: str,
    interval: str | None = None,
    smoothing: float = SMOOTHING,
    width: int = NUM_PIXELS,
) -> LiveResult:
    """Train a naive Bayes model incrementally by adding incoming images to its class totals."""
    table = VersionedTable(images.sparkSession, f"{folder}/model", _MODEL_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = accumulate_totals(
            table, batch_id, naive_bayes.class_totals(batch_df), ["label", "feature"]
        )
        table.commit(naive_bayes.with_parameters(totals, smoothing), batch_id)

    query = start(
        examples.usable_examples(images, width), folder, process_batch, interval
    )
    return LiveResult(query, table.snapshot)


def track_daily_accuracy(
    prediction_log: DataFrame,
    labels: DataFrame,
    folder: str,
    interval: str | None = None,
) -> LiveResult:
    """Track each model's accuracy per UTC day, deduplicating redelivered rows."""
    table = VersionedTable(
        prediction_log.sparkSession, f"{folder}/accuracy", _ACCURACY_SCHEMA
    )
    keys = ["model", "scored_day"]
    valid_df = prediction_log.filter("prediction IS NOT NULL AND scored_at IS NOT NULL")
    deduplicated_df = deduplicate_stream(
        valid_df, ["sample_id", "model", "prediction", "scored_at"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(
            batch_df.withColumn("scored_day", utc_date(F.col("scored_at")))
        ) as predictions:
            # Force evaluation so state is committed; a join with no labels would skip the batch.
            predictions.count()
            increments = metrics.accuracy(
                log_confusion_counts(predictions, labels, keys), keys
            ).drop("accuracy")
            totals = accumulate_totals(table, batch_id, increments, keys)
            table.commit(
                totals.withColumn("accuracy", F.try_divide("correct", "n")), batch_id
            )

    return LiveResult(
        start(deduplicated_df, folder, process_batch, interval), table.snapshot
    )
