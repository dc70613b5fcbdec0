"""End-to-end pipelines for the four digit classifiers, from raw pixels to predictions.

Each trainer reads only the training set and returns a function that replaces a DataFrame's
``features`` column with a ``prediction``. k-NN and naive Bayes only predict labels seen during
training, so their predictions are null if the training set is empty.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn.digits import (
    KNN_DIMENSION,
    LOGISTIC_DIMENSION,
    LOGISTIC_ITERATIONS,
    NUM_NEIGHBORS,
    NUM_PIXELS,
    SMOOTHING,
)
from trendlearn.models.logistic import fit_logistic, fit_reduced_logistic
from trendlearn.models.naive_bayes import fit_naive_bayes
from trendlearn.models.neighbor_index import Layout, PartitionedIndex, ReplicatedIndex
from trendlearn.models.neighbors import with_vote
from trendlearn.models.pca import Components, fit_components

Predictor = Callable[[DataFrame], DataFrame]
Trainer = Callable[[DataFrame], Predictor]

# Neighbor search strategy: "distributed" partitions both sides, "batches" does the same but
# broadcasts small query batches, and "replicated" broadcasts a small training set.
Strategy = Literal["distributed", "batches", "replicated"]


def train_knn(
    train: DataFrame,
    dimension: int = KNN_DIMENSION,
    k: int = NUM_NEIGHBORS,
    width: int = NUM_PIXELS,
    components: Components | None = None,
    strategy: Strategy = "distributed",
    layout: Layout = Layout(),
) -> Predictor:
    """Train a k-NN classifier on the top ``dimension`` principal components.

    Examples with a null label are used to fit PCA but are excluded from the neighbor index.
    Pass ``components`` already fitted to the same data to save a pass over it.
    """
    project = (
        (components or fit_components(train, dimension, width))
        .leading(dimension)
        .project
    )
    labeled_df = project(train.filter(F.col("label").isNotNull()))
    predict = train_knn_on_features(labeled_df, dimension, k, strategy, layout)
    return lambda df: predict(project(df))


def train_knn_on_features(
    train: DataFrame,
    width: int,
    k: int = NUM_NEIGHBORS,
    strategy: Strategy = "distributed",
    layout: Layout = Layout(),
) -> Predictor:
    """Train a k-NN classifier directly on ``features``, without projecting them."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    match strategy:
        case "distributed":
            search = PartitionedIndex(train, width, k, layout).nearest
        case "batches":
            search = PartitionedIndex(train, width, k, layout).nearest_for_batch
        case "replicated":
            search = ReplicatedIndex(train, width).nearest
        case _:
            raise ValueError(f"Unknown strategy: {strategy}")
    return lambda df: with_vote(search(df, k))


def train_logistic_raw(
    train: DataFrame, max_iter: int = LOGISTIC_ITERATIONS, width: int = NUM_PIXELS
) -> Predictor:
    """Train logistic regression on raw pixels."""
    return fit_logistic(train, width, max_iter).classifier.predict


def train_logistic_pca(
    train: DataFrame,
    dimension: int = LOGISTIC_DIMENSION,
    max_iter: int = LOGISTIC_ITERATIONS,
    width: int = NUM_PIXELS,
) -> Predictor:
    """Train logistic regression on the top ``dimension`` principal components."""
    components = fit_components(train, dimension, width)
    return (
        fit_reduced_logistic(train, components, max_iter)
        .classifier.after(components)
        .predict
    )


def train_naive_bayes_pca(
    train: DataFrame,
    dimension: int = NUM_PIXELS,
    smoothing: float = SMOOTHING,
    width: int = NUM_PIXELS,
) -> Predictor:
    """Train naive Bayes on PCA features, with negative values clamped to 0."""
    components = fit_components(train, dimension, width)
    classifier = fit_naive_bayes(
        components.project(train, clamp=True), dimension, smoothing
    )
    return lambda df: classifier.predict(components.project(df, clamp=True))


# Trainers by classifier name, using their default hyperparameters.
TRAINERS: dict[str, Trainer] = {
    "knn": train_knn,
    "logistic_raw": train_logistic_raw,
    "logistic_pca": train_logistic_pca,
    "naive_bayes": train_naive_bayes_pca,
}
