"""Hyperparameter sweeps and accuracy comparisons for the classifiers.

Each result row matches an independent run, but intermediate results are reused. PCA is fitted once,
since the top components do not depend on how many are kept, and one kNN search covers every ``k``.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.digits import (
    KNN_DIMENSION,
    LOGISTIC_DIMENSION,
    LOGISTIC_ITERATIONS,
    NUM_PIXELS,
)
from trendlearn.models import naive_bayes, neighbors
from trendlearn.models.classifiers import train_knn
from trendlearn.models.linear import LinearClassifier
from trendlearn.models.logistic import fit_logistic, fit_reduced_logistic
from trendlearn.models.neighbor_index import PartitionedIndex
from trendlearn.models.pca import fit_components
from trendlearn.operators import metrics
from trendlearn.operators.distribution import spread, union_all
from trendlearn.session import small_batches
from trendlearn.workspace import checkpoint

Setting = TypeVar("Setting")
Result = TypeVar("Result")

_MAX_PARALLEL_FITS = 4


def knn_sweep(
    train_df: DataFrame,
    test_df: DataFrame,
    dimensions: Sequence[int],
    ks: Sequence[int],
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Evaluate kNN accuracy for every combination of PCA dimension ``d`` and ``k``."""
    components = fit_components(train_df, max(dimensions), width)
    train_df, test_df = checkpoint(components.project(train_df)), checkpoint(
        components.project(test_df)
    )

    def evaluate_dimension(dimension: int) -> DataFrame:
        top_features = F.slice("features", 1, dimension)
        index = PartitionedIndex(
            train_df.withColumn("features", top_features), dimension, max(ks)
        )
        neighbors_df = index.nearest(
            test_df.withColumn("features", top_features), max(ks)
        )
        return neighbors.accuracy_by_k(neighbors_df, ks).select(
            F.lit(dimension).alias("d"), "*"
        )

    return union_all(
        _fit_in_parallel(train_df.sparkSession, evaluate_dimension, dimensions).values()
    )


def knn_leave_one_out(
    train_df: DataFrame,
    ks: Sequence[int],
    dimension: int = KNN_DIMENSION,
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Evaluate each ``k`` with leave-one-out cross-validation on the training set."""
    components = fit_components(train_df, dimension, width)
    train_df = checkpoint(components.project(train_df))
    index = PartitionedIndex(train_df, dimension, max(ks) + 1)
    neighbors_df = neighbors.leave_one_out_neighbors(index, train_df, max(ks))
    return neighbors.accuracy_by_k(neighbors_df.filter(F.size("neighbors") > 0), ks)


def logistic_sweep(
    train_df: DataFrame,
    test_df: DataFrame,
    dimensions: Sequence[int],
    max_iter: int = LOGISTIC_ITERATIONS,
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Return the training loss and test accuracy of logistic regression for each PCA dimension."""
    components = fit_components(train_df, max(dimensions), width)
    fits = _fit_in_parallel(
        train_df.sparkSession,
        lambda dimension: fit_reduced_logistic(
            train_df, components.leading(dimension), max_iter
        ),
        dimensions,
    )
    pixel_models = {
        d: fit.classifier.after(components.leading(d)) for d, fit in fits.items()
    }
    losses = F.map_from_arrays(
        F.lit(list(fits)), F.lit([fit.losses[-1] for fit in fits.values()])
    )
    return _accuracy_by_setting(test_df, "d", pixel_models).select(
        "d", losses[F.col("d")].alias("train_loss"), "n", "correct", "accuracy"
    )


def naive_bayes_dimension_sweep(
    train_df: DataFrame,
    test_df: DataFrame,
    dimensions: Sequence[int],
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Evaluate naive Bayes for each PCA dimension, clamping negative coordinates to 0."""
    components = fit_components(train_df, max(dimensions), width)
    totals_df = checkpoint(
        naive_bayes.class_totals(components.project(train_df, clamp=True))
    )

    def build_classifier(dimension: int) -> LinearClassifier:
        parameters_df = naive_bayes.with_parameters(
            totals_df.filter(F.col("feature") < dimension)
        )
        return naive_bayes.to_classifier(parameters_df, dimension).widened(
            components.dimension
        )

    models = _fit_in_parallel(train_df.sparkSession, build_classifier, dimensions)
    return _accuracy_by_setting(components.project(test_df, clamp=True), "d", models)


def naive_bayes_smoothing_sweep(
    train_df: DataFrame,
    test_df: DataFrame,
    smoothings: Sequence[float],
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Evaluate naive Bayes on raw pixels for each additive smoothing value."""
    totals_df = checkpoint(naive_bayes.class_totals(train_df))

    def build_classifier(smoothing: float) -> LinearClassifier:
        return naive_bayes.to_classifier(
            naive_bayes.with_parameters(totals_df, smoothing), width
        )

    models = _fit_in_parallel(train_df.sparkSession, build_classifier, smoothings)
    return _accuracy_by_setting(test_df, "smoothing", models)


def compare_classifiers(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Train and evaluate all four classifiers on the same train/test split.

    Each dataset is read and validated once, then checkpointed for reuse. The three linear models
    are scored in a single pass.
    """
    train_df, test_df = checkpoint(spread(train_df)), checkpoint(test_df)
    components = fit_components(train_df, NUM_PIXELS)
    top_components = components.leading(LOGISTIC_DIMENSION)
    trainers = {
        "logistic_raw": lambda: fit_logistic(train_df).classifier,
        "logistic_pca": lambda: fit_reduced_logistic(
            train_df, top_components
        ).classifier.after(top_components),
        "naive_bayes": lambda: naive_bayes.fit_naive_bayes(
            components.project(train_df, clamp=True)
        ),
        "knn": lambda: train_knn(train_df, components=components)(test_df),
    }
    models = _fit_in_parallel(
        train_df.sparkSession, lambda name: trainers[name](), list(trainers)
    )
    knn_accuracy_df = metrics.accuracy_by_setting(
        models.pop("knn"), "model", {"knn": F.col("prediction")}
    )

    logistic_scores = {
        name: models[name].scores() for name in ("logistic_raw", "logistic_pca")
    }
    scored_df = components.project(
        test_df.withColumns(logistic_scores), clamp=True
    ).withColumn("naive_bayes", models["naive_bayes"].scores())
    predictions = {
        name: model.best_label(F.col(name)) for name, model in models.items()
    }
    return knn_accuracy_df.unionByName(
        metrics.accuracy_by_setting(scored_df, "model", predictions)
    )


def _accuracy_by_setting(
    test_df: DataFrame, setting_col: str, models: Mapping[float, LinearClassifier]
) -> DataFrame:
    """Evaluate classifiers that share the same labels by stacking them and slicing the scores."""
    scored_df = test_df.withColumn(
        "scores", LinearClassifier.stacked(list(models.values())).scores()
    )
    predictions = {}
    for i, (value, model) in enumerate(models.items()):
        num_labels = len(model.labels)
        predictions[value] = model.best_label(
            F.slice("scores", i * num_labels + 1, num_labels)
        )
    return metrics.accuracy_by_setting(scored_df, setting_col, predictions)


def _fit_in_parallel(
    spark: SparkSession, fit: Callable[[Setting], Result], settings: Sequence[Setting]
) -> dict[Setting, Result]:
    """Run independent fits in a thread pool to keep executors busy between Spark jobs."""
    # The session config is shared, so set the batch size around the whole pool. Otherwise one
    # thread could restore it while another still needs small batches.
    with small_batches(spark), ThreadPoolExecutor(_MAX_PARALLEL_FITS) as pool:
        futures = {
            setting: pool.submit(inheritable_thread_target(spark)(fit), setting)
            for setting in settings
        }
        return {setting: future.result() for setting, future in futures.items()}
