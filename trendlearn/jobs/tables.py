"""Jobs that run on Parquet tables. ``data_dir`` is the directory containing the input tables."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from trendlearn.digits import (
    LOGISTIC_DIMENSION,
    LOGISTIC_ITERATIONS,
    SWEEP_DIMENSIONS,
    SWEEP_KS,
)
from trendlearn.jobs import costs, speedup, sweeps, upsert
from trendlearn.jobs.output import JobOutput
from trendlearn.models.classifiers import train_knn
from trendlearn.models.logistic import ReducedLogisticModel, fit_reduced_logistic
from trendlearn.models.pca import fit_components
from trendlearn.operators import stays
from trendlearn.operators.examples import filter_complete_examples
from trendlearn.sources import paths
from trendlearn.sources.tables import (
    SCHEMAS,
    read_table,
    read_test,
    read_train,
    stream_table,
)
from trendlearn.streaming import learning, trending

StreamName = Literal[
    "ingest", "overlap", "growth", "weekly", "knn", "naive-bayes", "accuracy"
]


def run_knn_sweep(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    dimensions: Sequence[int] = SWEEP_DIMENSIONS,
    ks: Sequence[int] = SWEEP_KS,
) -> DataFrame:
    """Write the kNN accuracy for every combination of dimension and k."""
    output = JobOutput(spark, output_path)
    train_df = read_train(spark, data_dir)
    test_df = read_test(spark, data_dir)
    return output.write_table(sweeps.knn_sweep(train_df, test_df, dimensions, ks))


def run_knn_costs(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    dimensions: Sequence[int] = SWEEP_DIMENSIONS,
    ks: Sequence[int] = SWEEP_KS,
    parallelisms: Sequence[int] = (),
) -> None:
    """Benchmark kNN on this application's executors and append the results to a table."""
    train_df = read_train(spark, data_dir)
    test_df = read_test(spark, data_dir)
    speedup.record_runs(
        costs.benchmark_knn(train_df, test_df, dimensions, ks, parallelisms), table_path
    )


def run_speedup_report(
    spark: SparkSession, table_path: str, output_path: str
) -> DataFrame:
    """Write speedup, efficiency and I/O metrics for the runs recorded by 'knn-costs'."""
    output = JobOutput(spark, output_path)
    return output.write_table(speedup.speedup_report(spark, table_path))


def run_trending_impact(
    spark: SparkSession, data_dir: str, output_path: str
) -> DataFrame:
    """Write a per-country comparison of view growth before and while videos are trending."""
    output = JobOutput(spark, output_path)
    return output.write_table(
        stays.trending_impact(read_table(spark, data_dir, "trending_videos"))
    )


def train_logistic_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    dimension: int = LOGISTIC_DIMENSION,
    max_iter: int = LOGISTIC_ITERATIONS,
) -> None:
    """Fit PCA and logistic regression on the training table and save them as one model."""
    paths.require_absent(spark, model_path)
    train_df = read_train(spark, data_dir)
    components = fit_components(train_df, dimension)
    classifier = fit_reduced_logistic(train_df, components, max_iter).classifier
    ReducedLogisticModel(components, classifier).save(spark, model_path)


def class_probabilities(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    """Predict per-digit probabilities for each complete test image using a saved model."""
    classifier = ReducedLogisticModel.load(spark, model_path).on_pixels()
    test_df = filter_complete_examples(
        read_table(spark, data_dir, "digit_test").drop("label")
    )
    return classifier.probabilities(test_df).withColumnRenamed("class", "digit")


def run_scoring(
    spark: SparkSession, data_dir: str, model_path: str, output_path: str
) -> DataFrame:
    """Score the test table with a saved model and write the digit probabilities."""
    output = JobOutput(spark, output_path)
    return output.write_table(class_probabilities(spark, data_dir, model_path))


def merge_trending(spark: SparkSession, delivery_path: str, table_path: str) -> None:
    """Upsert a Parquet batch of raw trending records into the daily table."""
    batch_df = spark.read.schema(SCHEMAS["trending_videos"]).parquet(delivery_path)
    upsert.upsert_batch(upsert.open_daily_table(spark, table_path), batch_df)


def run_stream(
    spark: SparkSession,
    name: StreamName,
    data_dir: str,
    folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Start or resume a stream in a directory. Without a trigger interval, stop once caught up."""

    def read_stream(table: str) -> DataFrame:
        return stream_table(spark, data_dir, table)

    match name:
        case "ingest":
            stream = trending.ingest_lines(
                read_stream("trending_lines"), folder, interval
            )
        case "overlap":
            stream = trending.track_category_overlap(
                read_stream("trending_videos"), folder, interval
            )
        case "growth":
            stream = trending.track_view_growth(
                read_stream("trending_videos"), folder, interval
            )
        case "weekly":
            stream = trending.track_weekly_videos(
                read_stream("trending_videos"), folder, interval
            )
        case "knn":
            predict = train_knn(read_train(spark, data_dir), strategy="batches")
            stream = learning.score_images(
                read_stream("digit_test"), predict, folder, interval
            )
        case "naive-bayes":
            stream = learning.update_naive_bayes(
                read_stream("digit_train"), folder, interval
            )
        case "accuracy":
            predictions_df = read_stream("prediction_log")
            labels_df = read_table(spark, data_dir, "sample_classes")
            stream = learning.track_daily_accuracy(
                predictions_df, labels_df, folder, interval
            )
        case _:
            raise ValueError(f"Unknown stream: {name}")
    return stream.final()
