from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tests.support import brute_force
from tests.support.compare import assert_same_rows, read_output_lines
from trendlearn.operators import metrics
from trendlearn.plans import evaluation


@pytest.fixture(scope="module")
def predictions(spark):
    pairs = [(0, 0), (0, 0), (1, 0), (1, 1), (1, 1), (0, 2), (1, 2), (1, 2)]
    return spark.createDataFrame(pairs, "prediction int, label int")


@pytest.mark.parametrize("classes", [None, range(3)])
def test_counts_and_scores_per_class(predictions, classes):
    counts_df = metrics.class_counts(
        metrics.confusion_matrix_counts(predictions), classes=classes
    )
    assert_same_rows(
        metrics.with_class_scores(counts_df).select(
            *counts_df.columns, "precision", "recall", "f1"
        ),
        [
            (0, 2, 1, 1, 4, 2 / 3, 2 / 3, 2 / 3),
            (1, 2, 3, 0, 3, 2 / 5, 1.0, 4 / 7),
            (2, 0, 0, 3, 5, 0.0, 0.0, 0.0),
        ],
    )


@pytest.mark.parametrize("classes", [None, range(2)])
def test_null_prediction_is_false_negative_but_not_false_positive(spark, classes):
    confusion_df = spark.createDataFrame(
        [(0, None, 2), (1, 1, 3)], "label int, prediction int, n bigint"
    )
    counts_df = metrics.class_counts(confusion_df, classes=classes)
    assert_same_rows(counts_df, [(0, 0, 0, 2, 3), (1, 3, 0, 0, 2)])


def test_unlisted_classes_still_count_as_negatives(predictions):
    counts_df = metrics.class_counts(
        metrics.confusion_matrix_counts(predictions), classes=[1, 7]
    )
    assert_same_rows(counts_df, [(1, 2, 3, 0, 3), (7, 0, 0, 0, 8)])


def test_weighted_scores_match_mllib_evaluator(predictions):
    counts_df = metrics.class_counts(metrics.confusion_matrix_counts(predictions))
    eval_df = predictions.selectExpr(
        "double(prediction) AS prediction", "double(label) AS label"
    )
    metric_specs = [("Precision", 1), ("Recall", 1), ("FMeasure", 1), ("FMeasure", 0.5)]
    expected = [
        MulticlassClassificationEvaluator(
            metricName=f"weighted{name}", beta=beta
        ).evaluate(eval_df)
        for name, beta in [*metric_specs, ("FalsePositiveRate", 1)]
    ]
    assert_same_rows(
        metrics.weighted_scores(metrics.with_class_scores(counts_df)), [(8, *expected)]
    )


def test_report_lines(spark, data_dir, tmp_path, monkeypatch):
    def format_float(number):
        return np.format_float_positional(number, trim="0")

    class_rows = brute_force.read_table_rows(data_dir, "sample_classes")
    ground_truth = {row["sample_id"]: row["label"] for row in class_rows}
    pairs_by_model = {}
    for row in brute_force.read_table_rows(data_dir, "prediction_log"):
        pair = ground_truth.get(row["sample_id"]), row["prediction"]
        if None not in pair:
            pairs_by_model.setdefault(row["model"], []).append(pair)

    expected = []
    for model, (labels, predicted_labels) in (
        (model, zip(*pairs)) for model, pairs in pairs_by_model.items()
    ):
        n, correct, accuracy = brute_force.accuracy_row(labels, predicted_labels)
        percent = (Decimal(100 * correct) / n).quantize(Decimal("0.01"), ROUND_HALF_UP)
        lines = [
            "Summary Stats",
            f"Precision = {format_float(accuracy)}",
            f"accuracy = {percent}%",
        ]
        for label in range(10):
            scores = brute_force.class_scores(labels, predicted_labels, label)[4:]
            for name, score in zip(("precision", "recall", "F1 Measure"), scores):
                lines.append(f"Label {label}.0 {name} = {format_float(score)}")
        expected += [(model, line_no, line) for line_no, line in enumerate(lines, 1)]
    monkeypatch.setattr(evaluation, "scratch_path", lambda *_: str(tmp_path / "report"))
    assert_same_rows(evaluation.metrics_report_lines(spark, data_dir), expected)
    with_headings = sorted(
        expected + [(model, 0, f"Model {model}") for model in pairs_by_model]
    )
    assert read_output_lines(tmp_path / "report") == [
        line for _, _, line in with_headings
    ]
