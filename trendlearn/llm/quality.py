"""Classify document quality with a small calibrated network over pooled random-indexing vectors."""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.kernels.arrays import to_lists, to_matrix
from trendlearn.llm.network import Network, fit_network
from trendlearn.llm.texts import map_texts
from trendlearn.llm.word_vectors import WordVectors, fit_word_vectors
from trendlearn.operators.distribution import broadcast_model

THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Scores each row using only its full ``text``, without a shuffle.

    Null text is treated as empty, and identical texts get identical scores. Duplicate rows and
    other columns are preserved and do not affect scoring. Empty input produces empty output.
    """

    word_vectors: WordVectors
    network: Network

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add or replace ``score`` (probability of good quality) and ``predicted`` (0 or 1)."""
        scored = documents.withColumn("score", self._probability(documents))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return documents.filter(self._probability(documents) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the word vectors and network under ``path``."""
        self.word_vectors.save(spark, f"{path}/word-vectors")
        self.network.save(spark, f"{path}/network")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by :meth:`save`."""
        return cls(
            WordVectors.load(spark, f"{path}/word-vectors"),
            Network.load(spark, f"{path}/network"),
        )

    def _probability(self, documents: DataFrame) -> Column:
        broadcast = broadcast_model(documents.sparkSession, self)

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            model = broadcast.value
            return pa.array(model.network.probabilities(model.word_vectors.pool(texts)))

        return map_texts(predict_probabilities, "double")


def train_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> QualityClassifier:
    """Fit word vectors on all ``documents`` and train the network on the labelled subset.

    ``labels`` maps ``doc_id`` to a ``quality`` of 0 or 1. Other values, null ids and unmatched ids
    are ignored, and conflicting labels for a document are averaged. The network trains on at most
    ``max_examples`` documents, sampled by id hash, which also bounds the data that is broadcast and
    collected. With no labelled examples, every score is 0.5.
    """
    word_vectors = fit_word_vectors(documents)
    broadcast = broadcast_model(documents.sparkSession, word_vectors)
    pooled = map_texts(
        lambda texts: to_lists(broadcast.value.pool(texts)), "array<float>"
    )
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*hash_order)
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", pooled.alias("features"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"), F.xxhash64("doc_id").alias("draw"))
        .toArrow()
        .sort_by("draw")
    )
    features = to_matrix(examples["features"]).reshape(-1, word_vectors.pooled_width)
    return QualityClassifier(
        word_vectors, fit_network(features, examples["quality"].to_numpy())
    )
