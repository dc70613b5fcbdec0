"""Queries that evaluate the models in the prediction log against ground truth labels.

Unless a query says otherwise, every log row with a prediction and a known label is counted,
including duplicates and rescored samples.
"""

from pyspark.sql import DataFrame, SparkSession

from trendlearn.functions.ratios import share_of_group_total
from trendlearn.jobs.output import JobOutput
from trendlearn.operators import metrics, prediction_log, reports
from trendlearn.sources.tables import read_table
from trendlearn.workspace import checkpoint, scratch_path

BY_MODEL = ("model",)


def join_predictions_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to its true label, dropping unknown samples."""
    joined = prediction_log.join_ground_truth(*_read_log_and_truth(spark, data_dir))
    return joined.select("sample_id", "model", "prediction", "label", "is_correct")


JOIN_PREDICTIONS_TRUTH_SQL = """
    SELECT sample_id, model, prediction, label, prediction = label AS is_correct
    FROM prediction_log JOIN sample_classes USING (sample_id)
"""
SCORED_PAIRS_SQL = (
    f"SELECT * FROM ({JOIN_PREDICTIONS_TRUTH_SQL}) WHERE is_correct IS NOT NULL"
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, as counts and as shares of the true class."""
    return _cells(spark, data_dir).withColumn(
        "label_share", share_of_group_total("n", "model", "label")
    )


CONFUSION_MATRIX_SQL = f"""
    SELECT model, label, prediction, count(*) AS n,
           n / sum(n) OVER (PARTITION BY model, label) AS label_share
    FROM ({SCORED_PAIRS_SQL})
    GROUP BY model, label, prediction
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one-vs-rest true and false positives and negatives per model and class."""
    return metrics.class_counts(_cells(spark, data_dir), BY_MODEL)


CONFUSION_COUNTS_SQL = f"""
    WITH pairs AS ({SCORED_PAIRS_SQL}),
    classes AS (SELECT model, label AS c FROM pairs UNION SELECT model, prediction FROM pairs)
    SELECT model, c AS label,
           count(*) FILTER (pairs.label = c AND prediction = c) AS tp,
           count(*) FILTER (pairs.label <> c AND prediction = c) AS fp,
           count(*) FILTER (pairs.label = c AND prediction <> c) AS fn,
           count(*) FILTER (pairs.label <> c AND prediction <> c) AS tn
    FROM classes JOIN pairs USING (model)
    GROUP BY model, c
"""

CLASS_SCORES_SQL = f"""
    SELECT model, label, tp + fn AS support,
           coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           coalesce(5 * tp / nullif(5 * tp + 4 * fp + fn, 0), 0) AS f_half,
           coalesce(fp / nullif(fp + tn, 0), 0) AS fpr
    FROM ({CONFUSION_COUNTS_SQL})
"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F-scores per model and class."""
    scores = metrics.with_class_scores(confusion_counts(spark, data_dir))
    return scores.select(
        "model", "label", "support", "precision", "recall", "f1", "f_half"
    )


PER_CLASS_METRICS_SQL = f"SELECT * EXCLUDE (fpr) FROM ({CLASS_SCORES_SQL})"


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support-weighted averages of each model's per-class metrics."""
    scores = metrics.with_class_scores(confusion_counts(spark, data_dir))
    return metrics.weighted_scores(scores, BY_MODEL)


WEIGHTED_METRICS_SQL = f"""
    SELECT model, sum(support)::BIGINT AS n,
           sum("precision" * support) / n AS weighted_precision,
           sum(recall * support) / n AS weighted_recall,
           sum(f1 * support) / n AS weighted_f1,
           sum(f_half * support) / n AS weighted_f_half,
           sum(fpr * support) / n AS weighted_fpr
    FROM ({CLASS_SCORES_SQL})
    GROUP BY model
"""


def overall_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by accuracy."""
    return prediction_log.accuracy_ranking(*_read_log_and_truth(spark, data_dir))


OVERALL_ACCURACY_SQL = """
    SELECT *, correct / n AS accuracy, (rank() OVER (ORDER BY correct / n DESC))::INT AS rank
    FROM (
        SELECT model, count(prediction = label) AS n,
               count(*) FILTER (prediction = label) AS correct, count(*) - n AS skipped
        FROM prediction_log LEFT JOIN sample_classes USING (sample_id)
        GROUP BY model
    )
    WHERE n > 0
"""


def metrics_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report of each model's accuracy and per-digit metrics, and return its lines."""
    cells = checkpoint(_cells(spark, data_dir))
    report = checkpoint(reports.metrics_report(cells, BY_MODEL))
    output = JobOutput(spark, scratch_path(spark, "metrics-report"))
    output.write_text(reports.with_model_headings(report))
    return report


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest predictions of each model pair for agreement and correctness."""
    return prediction_log.model_disagreement(*_read_log_and_truth(spark, data_dir))


MODEL_DISAGREEMENT_SQL = """
    WITH answers AS (
        SELECT sample_id, model, prediction, prediction = label AS hit
        FROM prediction_log JOIN sample_classes USING (sample_id)
        WHERE prediction IS NOT NULL AND label IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY sample_id, model ORDER BY scored_at DESC NULLS LAST, prediction
        ) = 1
    )
    SELECT a.model AS first_model, b.model AS second_model, count(*) AS n,
           count(*) FILTER (a.prediction = b.prediction) AS agree,
           count(*) FILTER (a.hit AND b.hit) AS both_right,
           count(*) FILTER (a.hit AND NOT b.hit) AS only_first,
           count(*) FILTER (NOT a.hit AND b.hit) AS only_second,
           count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
    FROM answers a JOIN answers b USING (sample_id)
    WHERE a.model < b.model
    GROUP BY a.model, b.model
"""


def _read_log_and_truth(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    log = read_table(spark, data_dir, "prediction_log")
    return log, read_table(spark, data_dir, "sample_classes")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_log.log_confusion_counts(
        *_read_log_and_truth(spark, data_dir), BY_MODEL
    )
