"""Jobs for CSV files of digit images. Each parses its input once and quarantines invalid lines.

Classification jobs write one prediction per valid test line, keyed by its position in the input,
and a metrics report. ``width`` is the number of pixels per image.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.digits import (
    NUM_CLASSES,
    KNN_DIMENSION,
    LOGISTIC_DIMENSION,
    LOGISTIC_ITERATIONS,
    NUM_NEIGHBORS,
    NUM_PIXELS,
    SMOOTHING,
)
from trendlearn.jobs.output import JobOutput
from trendlearn.models import classifiers
from trendlearn.models.pca import fit_components
from trendlearn.operators import metrics, reports
from trendlearn.operators.distribution import persisted, spread
from trendlearn.operators.examples import usable_examples
from trendlearn.session import small_batches
from trendlearn.sources import matrix_csv
from trendlearn.sources.lines import DATASETS, LINE_KEY, read_line_sets, read_lines
from trendlearn.sources.quarantine import filter_valid_lines, rejected
from trendlearn.sources.split_files import SplitFiles
from trendlearn.sources.tables import read_digits
from trendlearn.workspace import materialize


def run_knn(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    dimension: int = KNN_DIMENSION,
    k: int = NUM_NEIGHBORS,
    width: int = NUM_PIXELS,
    strategy: classifiers.Strategy = "distributed",
) -> DataFrame:
    """Classify label-first CSV files with k-NN and report per-label counts and metrics.

    Returns those counts and metrics. The ``replicated`` strategy avoids shuffles, but fails if the
    training set is too large to broadcast.
    """
    output = JobOutput(spark, output_path)
    trainer = partial(
        classifiers.train_knn, dimension=dimension, k=k, width=width, strategy=strategy
    )
    scores = _class_scores(
        _train_and_predict(
            _parse_labeled_files(spark, train_path, test_path, width), trainer, output
        )
    )
    output.write_report(reports.label_scores(scores, counts=True))
    return scores


def run_split_knn(
    spark: SparkSession,
    train_pixels_path: str,
    train_labels_path: str,
    test_pixels_path: str,
    test_labels_path: str,
    output_path: str,
    dimension: int = KNN_DIMENSION,
    k: int = NUM_NEIGHBORS,
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Classify separate pixel and label files with k-NN and report per-label metrics.

    Returns those metrics. Training images without a valid label are still used to fit PCA. The
    report starts by listing file pairs with mismatched line counts.
    """
    output = JobOutput(spark, output_path)
    files = SplitFiles.read(
        spark, train_pixels_path, train_labels_path, test_pixels_path, test_labels_path
    )
    parsed_df = _materialize_by_dataset(files.parsed_images(width))
    images = _examples(filter_valid_lines(parsed_df))
    components = fit_components(images.filter("dataset = 'train'"), dimension, width)
    # Project first so that the label join handles small PCA vectors instead of full pixel arrays.
    labels = (
        files.alignment()
        .filter(F.col("label").isNotNull())
        .select(_sample_id(), "label")
    )
    labeled_df = components.project(images).join(labels, "sample_id")
    train_df, test_df = _split_by_dataset(_materialize_by_dataset(labeled_df))
    predict = classifiers.train_knn_on_features(train_df, dimension, k)
    scores = _class_scores(_write_predictions(predict(test_df), output))
    output.set_aside(_get_split_file_rejects(parsed_df, files))
    output.write_report(
        reports.unequal_files(files.lengths()), reports.label_scores(scores)
    )
    return scores


def run_bulk_labeling(
    spark: SparkSession,
    train_table_path: str,
    pixels_path: str,
    output_path: str,
    dimension: int = KNN_DIMENSION,
    k: int = NUM_NEIGHBORS,
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Predict labels for unlabelled pixel files with k-NN trained on an image table.

    Writes and returns one row per input line, with ``prediction``, ``votes`` and ``nearest_id``.
    These are null if the line is invalid or the training set is empty.
    """
    output = JobOutput(spark, output_path)
    train_df = usable_examples(read_digits(spark, train_table_path), width)
    predict = classifiers.train_knn(train_df, dimension, k, width)
    lines = spread(read_lines(spark, pixels_path), *LINE_KEY)
    parsed_df = materialize(matrix_csv.parse_pixel_lines(lines, width), "parsed-lines")
    nearest_id = F.get("neighbors", 0)["sample_id"].alias("nearest_id")
    predictions = predict(_examples(filter_valid_lines(parsed_df)))
    labeled_df = predictions.select("sample_id.*", "prediction", "votes", nearest_id)
    invalid_df = rejected(parsed_df).select(*LINE_KEY)
    table = output.write_table(
        labeled_df.unionByName(invalid_df, allowMissingColumns=True)
    )
    output.set_aside(rejected(parsed_df))
    return table


def run_logistic_raw(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    max_iter: int = LOGISTIC_ITERATIONS,
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Classify label-first CSV files with logistic regression on raw pixels.

    Returns the predictions, and reports accuracy and per-class precision.
    """
    output = JobOutput(spark, output_path)
    trainer = partial(classifiers.train_logistic_raw, max_iter=max_iter, width=width)
    predictions = _train_and_predict(
        _parse_labeled_files(spark, train_path, test_path, width), trainer, output
    )
    output.write_report(
        _summarize_accuracy(predictions),
        reports.class_precisions(_class_scores(predictions)),
    )
    return predictions


def run_logistic_pca(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    dimension: int = LOGISTIC_DIMENSION,
    max_iter: int = LOGISTIC_ITERATIONS,
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Classify label-first CSV files with logistic regression on PCA features.

    Returns the predictions, and reports accuracy.
    """
    output = JobOutput(spark, output_path)
    trainer = partial(
        classifiers.train_logistic_pca,
        dimension=dimension,
        max_iter=max_iter,
        width=width,
    )
    predictions = _train_and_predict(
        _parse_labeled_files(spark, train_path, test_path, width), trainer, output
    )
    output.write_report(_summarize_accuracy(predictions))
    return predictions


def run_naive_bayes(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    dimension: int = NUM_PIXELS,
    smoothing: float = SMOOTHING,
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Classify label-first CSV files with naive Bayes on PCA features, clamping negatives to 0.

    Returns the predictions, and reports accuracy.
    """
    output = JobOutput(spark, output_path)
    trainer = partial(
        classifiers.train_naive_bayes_pca,
        dimension=dimension,
        smoothing=smoothing,
        width=width,
    )
    predictions = _train_and_predict(
        _parse_labeled_files(spark, train_path, test_path, width), trainer, output
    )
    output.write_report(_summarize_accuracy(predictions))
    return predictions


def load_labeled(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Load label-first CSV files into a Parquet table of labelled images."""
    output = JobOutput(spark, output_path)
    with persisted(
        _parse_labeled_files(spark, train_path, test_path, width)
    ) as parsed_df:
        table = output.write_table(
            filter_valid_lines(parsed_df).select(
                *LINE_KEY, "dataset", "label", "pixels"
            )
        )
        output.set_aside(rejected(parsed_df))
    return table


def load_split(
    spark: SparkSession,
    train_pixels_path: str,
    train_labels_path: str,
    test_pixels_path: str,
    test_labels_path: str,
    output_path: str,
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Load separate pixel and label files into a Parquet table and report line count mismatches."""
    output = JobOutput(spark, output_path)
    files = SplitFiles.read(
        spark, train_pixels_path, train_labels_path, test_pixels_path, test_labels_path
    )
    labels = files.alignment().filter(F.col("label").isNotNull())
    with persisted(files.parsed_images(width)) as parsed_df:
        labeled_df = filter_valid_lines(parsed_df).join(labels, list(LINE_KEY))
        table = output.write_table(
            labeled_df.select("file_id", "line_no", "dataset", "label", "pixels")
        )
        output.set_aside(_get_split_file_rejects(parsed_df, files))
    output.write_report(reports.unequal_files(files.lengths()))
    return table


def quarantine_labeled(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Validate label-first CSV files and write only the rejected lines, with rejection reasons."""
    output = JobOutput(spark, output_path)
    parsed_df = _parse_labeled_files(spark, train_path, test_path, width)
    return output.write_table(rejected(parsed_df).hint("rebalance"))


def _parse_labeled_files(
    spark: SparkSession, train_path: str, test_path: str, width: int
) -> DataFrame:
    lines = spread(read_line_sets(spark, train_path, test_path), *LINE_KEY)
    return matrix_csv.parse_labeled_lines(lines, width)


def _materialize_by_dataset(df: DataFrame) -> DataFrame:
    return materialize(df, "images", partition_by="dataset")


def _sample_id() -> Column:
    return F.struct(*LINE_KEY).alias("sample_id")


def _examples(images: DataFrame) -> DataFrame:
    optional_cols = (name for name in ("dataset", "label") if name in images.columns)
    return images.select(
        _sample_id(), *optional_cols, F.col("pixels").alias("features")
    )


def _split_by_dataset(examples: DataFrame) -> list[DataFrame]:
    return [
        examples.filter(F.col("dataset") == name).drop("dataset") for name in DATASETS
    ]


def _train_and_predict(
    parsed_df: DataFrame, trainer: classifiers.Trainer, output: JobOutput
) -> DataFrame:
    """Fit on the training set, write test set predictions and quarantine invalid lines."""
    parsed_df = _materialize_by_dataset(parsed_df)
    train_df, test_df = _split_by_dataset(_examples(filter_valid_lines(parsed_df)))
    predictions = _write_predictions(trainer(train_df)(test_df), output)
    output.set_aside(rejected(parsed_df))
    return predictions


def _write_predictions(predictions: DataFrame, output: JobOutput) -> DataFrame:
    with small_batches(predictions.sparkSession):
        return output.write_table(
            predictions.select("sample_id.*", "label", "prediction")
        )


def _get_split_file_rejects(parsed_df: DataFrame, files: SplitFiles) -> DataFrame:
    return rejected(parsed_df).unionByName(
        files.rejected_labels(), allowMissingColumns=True
    )


def _class_scores(predictions: DataFrame) -> DataFrame:
    confusion_counts = metrics.confusion_matrix_counts(predictions)
    return metrics.with_class_scores(
        metrics.class_counts(confusion_counts, classes=range(NUM_CLASSES))
    )


def _summarize_accuracy(predictions: DataFrame) -> DataFrame:
    return reports.accuracy_summary(metrics.confusion_matrix_counts(predictions))
