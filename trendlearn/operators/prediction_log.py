"""Evaluate a prediction log, ``(sample_id, model, prediction, scored_at)``, against true labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.operators.pairs import count_pairs


def join_ground_truth(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the log to the ground truth on ``sample_id``, adding ``label`` and ``is_correct``.

    Every matching row is returned, so hot keys cannot be pre-aggregated. This is a plain inner
    join that relies on adaptive query execution to split skewed partitions.
    """
    return log.join(labels, "sample_id").withColumn(
        "is_correct", F.col("prediction") == F.col("label")
    )


def log_confusion_counts(
    log: DataFrame, labels: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute confusion matrix counts from log rows with both a prediction and a true label."""
    return (
        _labeled_counts(log, labels, by)
        .filter(_is_scorable())
        .groupBy(*by, "label", "prediction")
        .agg(F.sum("count").alias("n"))
    )


def accuracy_ranking(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank the models by accuracy, and count each model's rows that could not be scored."""
    return (
        _labeled_counts(log, labels, ["model"])
        .groupBy("model")
        .agg(
            _count_where(_is_scorable()).alias("n"),
            _count_where(F.col("prediction") == F.col("label")).alias("correct"),
            _count_where(~_is_scorable()).alias("skipped"),
        )
        .filter("n > 0")
        .withColumn("accuracy", F.try_divide("correct", "n"))
        .withColumn("rank", F.rank().over(Window.orderBy(F.desc("accuracy"))))
    )


def latest_predictions(log: DataFrame) -> DataFrame:
    """Return the latest non-null prediction per sample and model; ties go to the lowest value."""
    latest = F.max(
        F.struct("scored_at", (-F.col("prediction").cast("bigint")), "prediction")
    )
    return (
        log.filter(F.col("prediction").isNotNull())
        .groupBy("sample_id", "model")
        .agg(latest["prediction"].alias("prediction"))
    )


def model_disagreement(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare the latest predictions of each model pair on the labelled samples both scored."""
    sample_predictions = (
        latest_predictions(log)
        .groupBy("sample_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("model", "prediction"))).alias(
                "answers"
            )
        )
        .join(labels.filter(F.col("label").isNotNull()), "sample_id")
        .select("label", "answers")
    )
    first = F.col("first.prediction")
    second = F.col("second.prediction")
    first_correct = first == F.col("label")
    second_correct = second == F.col("label")
    return (
        count_pairs(sample_predictions, "answers")
        .groupBy(
            F.col("first.model").alias("first_model"),
            F.col("second.model").alias("second_model"),
        )
        .agg(
            F.sum("count").alias("n"),
            _count_where(first == second).alias("agree"),
            _count_where(first_correct & second_correct).alias("both_right"),
            _count_where(first_correct & ~second_correct).alias("only_first"),
            _count_where(~first_correct & second_correct).alias("only_second"),
            _count_where(~first_correct & ~second_correct).alias("both_wrong"),
        )
    )


def _labeled_counts(log: DataFrame, labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pre-aggregate the log before joining labels, to avoid skew from frequently scored samples."""
    return (
        log.groupBy("sample_id", *by, "prediction")
        .count()
        .join(labels, "sample_id", "left")
    )


def _is_scorable() -> Column:
    return F.col("prediction").isNotNull() & F.col("label").isNotNull()


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
