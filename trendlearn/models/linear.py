"""The linear classifier that represents fitted logistic regression and naive Bayes models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.functions.vectors import vector_sum
from trendlearn.kernels.arrays import to_lists
from trendlearn.models.batches import map_vectors
from trendlearn.models.pca import Components
from trendlearn.models.storage import Storable


@dataclass(frozen=True, eq=False)
class LinearClassifier(Storable):
    """Scores each label as ``bias + weights @ features``. ``labels`` are in ascending order."""

    labels: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def stacked(cls, classifiers: Sequence["LinearClassifier"]) -> "LinearClassifier":
        """Combine ``classifiers`` into one that outputs their scores concatenated in order."""
        params = ((model.labels, model.weights, model.bias) for model in classifiers)
        return cls(*map(np.concatenate, zip(*params)))

    def after(self, components: Components) -> "LinearClassifier":
        """Compose the weights with a PCA projection to score unprojected features in one step."""
        return replace(self, weights=self.weights @ components.loadings.T)

    def widened(self, width: int) -> "LinearClassifier":
        """Zero-pad the weights to ``width`` features, so the extra features are ignored."""
        padding = (0, 0), (0, width - self.weights.shape[1])
        return replace(self, weights=np.pad(self.weights, padding))

    def scores(self) -> Column:
        """Return an array column of per-label scores computed from ``features``."""
        weights = np.ascontiguousarray(self.weights)
        bias = self.bias

        # Unlike a matrix product, one dot product per score rounds identical inputs identically.
        def score_batch(features: np.ndarray) -> pa.Array:
            return to_lists(
                np.vecdot(features.astype(float)[:, None, :], weights) + bias
            )

        return map_vectors(score_batch, "array<double>")

    def best_label(self, scores: Column) -> Column:
        """Return the top-scoring label (the lowest on ties), or null if there are no labels."""
        position = F.array_position(scores, F.array_max(scores)).cast("int")
        return F.get(F.lit(self.labels.tolist()).cast("array<int>"), position - 1)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the ``prediction`` and its ``score``."""
        scores = F.col("features")
        return (
            df.withColumn("features", self.scores())
            .withColumns(
                {"prediction": self.best_label(scores), "score": F.array_max(scores)}
            )
            .drop("features")
        )

    def probabilities(self, df: DataFrame) -> DataFrame:
        """Return one row per example and ``class`` with its softmax ``probability``."""
        exp_scores = F.transform(
            "features", lambda score: F.exp(score - F.array_max("features"))
        )
        total = vector_sum(F.col("features"))
        scores_by_class = F.map_from_arrays(F.lit(self.labels.tolist()), "features")
        return (
            df.withColumn("features", self.scores())
            .withColumn("features", exp_scores)
            .withColumn("_total", total)
            .select("*", F.explode(scores_by_class).alias("class", "probability"))
            .withColumn("probability", F.col("probability") / F.col("_total"))
            .drop("features", "_total")
        )

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame with one row per label and feature."""
        row, feature = np.indices(self.weights.shape, np.int32).reshape(2, -1)
        columns = {
            "label": self.labels[row],
            "feature": feature,
            "weight": self.weights.ravel(),
        }
        return spark.createDataFrame(
            pa.table(columns), "label int, feature int, weight double"
        )
