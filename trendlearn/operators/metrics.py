"""Evaluation metrics for multiclass classifiers.

Metrics are derived from confusion matrix cells, ``(label, prediction, n)``, so predictions are read
once. ``group_cols`` lists additional columns, such as the model, to group the metrics by.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.functions.ratios import rate


def confusion_matrix_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows per label and prediction."""
    return predictions.groupBy(*group_cols, "label", "prediction").agg(
        F.count("*").alias("n")
    )


def accuracy(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``correct`` and ``accuracy``, which is null if there are no predictions."""
    return (
        cells.groupBy(*group_cols)
        .agg(
            _sum_counts_where().alias("n"),
            _sum_counts_where(F.col("prediction") == F.col("label")).alias("correct"),
        )
        .withColumn("accuracy", F.try_divide("correct", "n"))
    )


def accuracy_by_setting(
    df: DataFrame, param_name: str, predictions: Mapping[float | str, Column]
) -> DataFrame:
    """Compute the accuracy for each value of a hyperparameter in a single pass.

    Returns one row per value, even if the input is empty.
    """
    scores = [
        F.struct(
            F.lit(value).alias(param_name),
            F.count("*").alias("n"),
            F.count_if(prediction == F.col("label")).alias("correct"),
        )
        for value, prediction in predictions.items()
    ]
    return (
        df.agg(F.array(*scores).alias("scores"))
        .select(F.inline("scores"))
        .withColumn("accuracy", F.try_divide("correct", "n"))
    )


def class_counts(
    cells: DataFrame,
    group_cols: Sequence[str] = (),
    classes: Iterable[int] | None = None,
) -> DataFrame:
    """Compute one-vs-rest ``tp``, ``fp``, ``fn`` and ``tn`` for each class.

    ``classes`` defaults to all classes that occur as a label or a prediction. A null prediction is
    a false negative for its label and is not a false positive for any class.
    """
    cell_classes = F.array_distinct(F.array_compact(F.array("label", "prediction")))
    class_filter = F.lit(True)
    if classes is not None:
        requested = F.lit(list(classes))
        cell_classes = F.array_union(cell_classes, requested)
        class_filter = F.array_contains(requested, F.col("class"))
        if not group_cols:
            # Add a zero-count cell so the requested classes appear even without predictions.
            placeholder_df = cells.sparkSession.range(1, numPartitions=1).select(
                F.lit(0).alias("n")
            )
            cells = cells.unionByName(placeholder_df, allowMissingColumns=True)
    is_actual, is_predicted = (
        F.col(name).eqNullSafe(F.col("class")) for name in ("label", "prediction")
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (
        cells.withColumn("class", F.explode(cell_classes))
        .groupBy(*group_cols, "class")
        .agg(
            _sum_counts_where(is_actual & is_predicted).alias("tp"),
            _sum_counts_where(~is_actual & is_predicted).alias("fp"),
            _sum_counts_where(is_actual & ~is_predicted).alias("fn"),
        )
        .withColumn(
            "tn", F.sum(tp + fn).over(Window.partitionBy(*group_cols)) - tp - fp - fn
        )
        .filter(class_filter)
        .withColumnRenamed("class", "label")
    )


def f_measure(beta: float) -> Column:
    """Compute F-beta from :func:`class_counts`, weighting recall ``beta`` times precision."""
    weighted_tp = (1 + beta**2) * F.col("tp")
    return rate(weighted_tp, weighted_tp + beta**2 * F.col("fn") + F.col("fp"))


def with_class_scores(counts: DataFrame) -> DataFrame:
    """Add support, precision, recall, F1, F0.5 and false-positive rate to :func:`class_counts`."""
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "support": tp + fn,
            "precision": rate(tp, tp + fp),
            "recall": rate(tp, tp + fn),
            "f1": f_measure(1.0),
            "f_half": f_measure(0.5),
            "fpr": rate(fp, fp + tn),
        }
    )


def weighted_scores(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Average the per-class metrics, weighted by support."""
    support = F.col("support")
    averages = [
        rate(F.sum(F.col(name) * support), F.sum(support)).alias(f"weighted_{name}")
        for name in ("precision", "recall", "f1", "f_half", "fpr")
    ]
    return scores.groupBy(*group_cols).agg(F.sum(support).alias("n"), *averages)


def _sum_counts_where(condition: Column | None = None) -> Column:
    n = F.col("n") if condition is None else F.when(condition, F.col("n"))
    return F.coalesce(F.sum(n), F.lit(0))
