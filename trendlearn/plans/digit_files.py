"""Queries that run the digit CSV jobs on the archived raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.jobs import digits as jobs
from trendlearn.jobs import stored_knn
from trendlearn.operators.distribution import spread
from trendlearn.operators.ordering import number_lines
from trendlearn.sources.lines import LINE_KEY
from trendlearn.sources.split_files import SplitFiles
from trendlearn.sources.tables import read_table, table_path
from trendlearn.workspace import scratch_path

_NUMBERS_SQL = r"""
    list_transform(string_split(line, ','),
                   lambda f: CASE WHEN regexp_full_match(f, '\d+') THEN TRY_CAST(f AS INT) END)
"""
_VALID_PIXELS_SQL = "(list_count(numbers) = len(numbers) AND list_max(numbers) <= 255)"
_LINE_NO_SQL = "row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) - 1"

LABELED_LINES_SQL = f"""
    SELECT *, CASE WHEN len(numbers) <> 785 THEN 'wrong_width'
                   WHEN numbers[1] IS NULL OR numbers[1] > 9 THEN 'bad_label'
                   WHEN NOT {_VALID_PIXELS_SQL} THEN 'bad_pixel' END AS reason
    FROM (SELECT *, {_NUMBERS_SQL} AS numbers FROM digit_lines)
"""

LINE_PAIRS_SQL = f"""
    WITH pixels AS (SELECT *, {_LINE_NO_SQL} AS line_no, {_NUMBERS_SQL} AS numbers FROM pixel_lines),
    labels AS (
        SELECT file_id, {_LINE_NO_SQL} AS line_no,
               CASE WHEN regexp_full_match(line, '0*[0-9]') THEN line[-1]::INT END AS label
        FROM label_lines
    )
    SELECT *, len(numbers) = 784 AND {_VALID_PIXELS_SQL} AND label IS NOT NULL AS usable
    FROM pixels LEFT JOIN labels USING (file_id, line_no)
"""


def knn_labeled_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-NN on label-first files and return per-class confusion counts and metrics."""
    scores = jobs.run_knn(spark, *_labeled_paths(data_dir), scratch_path(spark, "knn"))
    return scores.select("label", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def knn_split_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-NN on separate pixel and label files and return per-class metrics."""
    scores = jobs.run_split_knn(
        spark, *_split_paths(data_dir), scratch_path(spark, "split-knn")
    )
    return scores.select("label", "support", "precision", "recall", "f1")


def knn_bulk_labeling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a k-NN prediction for each line of the unlabelled pixel files, or null if invalid."""
    input_paths = (
        table_path(data_dir, name) for name in ("digit_train", "pixel_lines")
    )
    return jobs.run_bulk_labeling(spark, *input_paths, scratch_path(spark, "bulk-knn"))


def knn_training_update_job(
    spark: SparkSession, data_dir: str, classifier_path: str | None = None
) -> DataFrame:
    """Add two batches of labelled files to a stored classifier and return prediction changes."""
    classifier_path = classifier_path or scratch_path(spark, "stored-knn")
    input_paths = (table_path(data_dir, name) for name in ("digit_train", "digit_test"))
    stored_knn.create_classifier(spark, *input_paths, classifier_path)
    classifier = stored_knn.StoredClassifier(spark, classifier_path)
    lines = read_table(spark, data_dir, "digit_lines").filter("dataset = 'train'")
    is_first_batch = F.col("file_id") <= (lines.agg(F.avg("file_id")).first()[0] or 0)
    for batch in (lines.filter(is_first_batch), lines.filter(~is_first_batch)):
        classifier.add(batch)
    return classifier.changes()


def logistic_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression predictions for label-first files, using raw pixels."""
    return jobs.run_logistic_raw(
        spark, *_labeled_paths(data_dir), scratch_path(spark, "logistic")
    )


def logistic_pca_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression predictions for label-first files, using 128 PCA components."""
    return jobs.run_logistic_pca(
        spark, *_labeled_paths(data_dir), scratch_path(spark, "logistic")
    )


def naive_bayes_pca_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive Bayes predictions for label-first files, using all PCA components."""
    return jobs.run_naive_bayes(
        spark, *_labeled_paths(data_dir), scratch_path(spark, "bayes")
    )


def load_labeled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load label-first files into a table of labelled images."""
    return jobs.load_labeled(
        spark, *_labeled_paths(data_dir), scratch_path(spark, "images")
    )


LOAD_LABELED_MATRIX_SQL = f"""
    SELECT file_id, byte_offset, dataset, numbers[1] AS label, numbers[2:] AS pixels
    FROM ({LABELED_LINES_SQL}) WHERE reason IS NULL
"""


def quarantine_matrix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid label-first lines and return their field counts and rejection reasons."""
    output_path = scratch_path(spark, "rejected")
    return jobs.quarantine_labeled(spark, *_labeled_paths(data_dir), output_path).drop(
        "line"
    )


QUARANTINE_MATRIX_LINES_SQL = f"""
    SELECT file_id, byte_offset, dataset, len(numbers)::INT AS n_fields, reason
    FROM ({LABELED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def load_split_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load separate pixel and label files into a table of labelled images."""
    return jobs.load_split(
        spark, *_split_paths(data_dir), scratch_path(spark, "images")
    )


LOAD_SPLIT_MATRIX_SQL = f"""
    SELECT file_id, line_no, dataset, label, numbers AS pixels FROM ({LINE_PAIRS_SQL}) WHERE usable
"""


def check_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the line counts of each pixel and label file pair, and count its valid records."""
    pixel_lines = spread(read_table(spark, data_dir, "pixel_lines"), *LINE_KEY)
    return SplitFiles(pixel_lines, read_table(spark, data_dir, "label_lines")).check()


CHECK_SPLIT_FILES_SQL = f"""
    SELECT file_id, coalesce(p.n, 0) AS pixel_count, coalesce(l.n, 0) AS label_count,
           coalesce(p.pairs, 0) AS usable_pairs, pixel_count = label_count AS aligned
    FROM (
        SELECT file_id, count(*) AS n, count(*) FILTER (usable) AS pairs
        FROM ({LINE_PAIRS_SQL}) GROUP BY file_id
    ) p
    FULL JOIN (SELECT file_id, count(*) AS n FROM label_lines GROUP BY file_id) l USING (file_id)
"""


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each pixel line within its file and dataset, for use as a surrogate key."""
    line_keys = read_table(spark, data_dir, "pixel_lines").select(*LINE_KEY, "dataset")
    return number_lines(line_keys, across="dataset")


ASSIGN_ROW_IDS_SQL = f"""
    SELECT file_id, byte_offset, dataset, {_LINE_NO_SQL} AS line_no,
           row_number() OVER (PARTITION BY dataset ORDER BY file_id, byte_offset) - 1 AS row_id
    FROM pixel_lines
"""


def _labeled_paths(data_dir: str) -> list[str]:
    """Return the training and test paths, which are the same because one table holds both sets."""
    return [table_path(data_dir, "digit_lines")] * 2


def _split_paths(data_dir: str) -> list[str]:
    return [
        table_path(data_dir, "pixel_lines"),
        table_path(data_dir, "label_lines"),
    ] * 2
