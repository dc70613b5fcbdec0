"""Queries for k-nearest-neighbour (k-NN) digit classification, evaluation and benchmarking.

Unless noted otherwise, distances use the top 50 principal components of the training set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.digits import (
    KNN_DIMENSION,
    NUM_NEIGHBORS,
    NUM_PIXELS,
    SWEEP_DIMENSIONS,
    SWEEP_KS,
)
from trendlearn.jobs import costs, speedup, sweeps, tables
from trendlearn.models import neighbors
from trendlearn.models.classifiers import train_knn
from trendlearn.models.neighbor_index import Layout, PartitionedIndex
from trendlearn.models.pca import fit_components
from trendlearn.sources.tables import read_test, read_train
from trendlearn.workspace import shared_folder

BENCHMARK_DIMENSIONS = (16, 50)
BENCHMARK_KS = (1, 5)


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest training images for each test image using exact search."""
    index, test = _prepare_index_and_test(spark, data_dir, NUM_NEIGHBORS)
    return neighbors.explode_neighbors(index.nearest(test, NUM_NEIGHBORS))


def partitioned_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`nearest_neighbors` with at least 16 index cells, even on a small training set."""
    index, test = _prepare_index_and_test(
        spark, data_dir, NUM_NEIGHBORS, Layout(min_cells=16)
    )
    return neighbors.explode_neighbors(index.nearest(test, NUM_NEIGHBORS))


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted digit, neighbour labels and votes for each test image."""
    predict = train_knn(read_train(spark, data_dir))
    return _drop_null_predictions(predict(read_test(spark, data_dir))).drop("neighbors")


def knn_raw_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return k-NN predictions on raw pixels as a baseline for dimensionality reduction."""
    index = PartitionedIndex(read_train(spark, data_dir), NUM_PIXELS, NUM_NEIGHBORS)
    neighbors_df = index.nearest(read_test(spark, data_dir), NUM_NEIGHBORS)
    nearest = F.get("neighbors", 0)
    return _drop_null_predictions(neighbors.with_vote(neighbors_df)).select(
        "sample_id",
        "label",
        "prediction",
        "votes",
        nearest["sample_id"].alias("nearest_id"),
        nearest["squared_distance"].cast("bigint").alias("nearest_squared_distance"),
    )


def class_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distances between test and training images for each pair of labels."""
    return neighbors.class_distances(*_prepare_index_and_test(spark, data_dir))


def true_label_distance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance rank of each test image's nearest neighbour with the same label."""
    return neighbors.rank_nearest_same_class(*_prepare_index_and_test(spark, data_dir))


def knn_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out accuracy for k = 1, 3 and 5 using only the training set."""
    return sweeps.knn_leave_one_out(read_train(spark, data_dir), SWEEP_KS)


def knn_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy for 8, 16 and 50 components with k = 1, 3 and 5."""
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    return sweeps.knn_sweep(train, test, SWEEP_DIMENSIONS, SWEEP_KS)


def knn_resource_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark runtime and I/O by dimension, ``k`` and parallelism on this session's executors."""
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    return costs.benchmark_knn(train, test, BENCHMARK_DIMENSIONS, BENCHMARK_KS)


def knn_speedup_report(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Benchmark this submission and compare it with all earlier runs in the same table.

    The table defaults to ``knn-runs`` in the shared folder, so submissions that share that folder
    are compared with each other.
    """
    table_path = table_path or f"{shared_folder(spark)}/knn-runs"
    tables.run_knn_costs(spark, data_dir, table_path, [KNN_DIMENSION], [NUM_NEIGHBORS])
    return speedup.speedup_report(spark, table_path)


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate neighbours per test image by searching a small training subset."""
    return neighbors.explode_neighbors(_approximate_neighbors(spark, data_dir)).drop(
        "neighbor_label"
    )


def approx_knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from :func:`approx_nearest_neighbors`; results rarely differ from exact k-NN."""
    predictions = neighbors.with_vote(_approximate_neighbors(spark, data_dir))
    return _drop_null_predictions(predictions).select(
        "sample_id", "label", "prediction"
    )


def _prepare_index_and_test(
    spark: SparkSession,
    data_dir: str,
    max_k: int | None = None,
    layout: Layout = Layout(),
) -> tuple[PartitionedIndex, DataFrame]:
    train = read_train(spark, data_dir)
    components = fit_components(train, KNN_DIMENSION)
    index = PartitionedIndex(components.project(train), KNN_DIMENSION, max_k, layout)
    return index, components.project(read_test(spark, data_dir))


def _approximate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    project = fit_components(train, KNN_DIMENSION).project
    return neighbors.approximate_nearest(
        project(train), project(test), NUM_NEIGHBORS, KNN_DIMENSION
    )


def _drop_null_predictions(predictions: DataFrame) -> DataFrame:
    """Drop rows with no neighbours to predict from, which occur when the training set is empty."""
    return predictions.filter(F.size("neighbors") > 0)
