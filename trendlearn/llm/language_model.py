"""Scoring texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the next lower order, down to a uniform
distribution over the vocabulary plus one unknown word::

    p[n](w | h) = weight * count(h, w) / count(h) + (1 - weight) * p[n - 1](w | shorter h)

The weight depends on the order and on the context count, bucketed by powers of two. To fit the
weights, some training documents are held out from the counts, and expectation-maximisation (EM)
maximises their likelihood. Scoring then uses all counts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from trendlearn.llm.ngram_counts import (
    Block,
    CountedDocuments,
    lag_within_documents,
    materialize_blocks,
    materialize_counts,
)
from trendlearn.llm.texts import null_to_empty
from trendlearn.workspace import materialize

_NUM_BUCKETS = 64
# EM needs only the ratio of two estimates per token. A fine-grained histogram of those ratios
# bounds the data collected to the driver, regardless of corpus size.
_BINS_PER_OCTAVE = 32
_OCTAVES = 48
_NUM_BINS = 2 * _OCTAVES * _BINS_PER_OCTAVE + 1

_SCORES_SCHEMA = (
    "doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class _Estimator:
    """Computes model probabilities from n-gram counts and training corpus totals."""

    tokens: int
    documents: int
    vocabulary: int
    weights: Sequence[np.ndarray] = ()

    def estimate(
        self, batch: CountedDocuments, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's order-n maximum-likelihood estimate and context count bucket."""
        if n == 1:
            context_counts = np.full(batch.lengths.sum(), self.tokens)
        else:
            context_counts = lag_within_documents(
                batch.counts[n - 2], batch.lengths, self.documents
            )
        return (
            batch.counts[n - 1] / np.maximum(context_counts, 1),
            np.frexp(context_counts)[1],
        )

    def mix(self, batch: CountedDocuments) -> np.ndarray | float:
        """Return each token's probability, interpolated over the orders with fitted weights."""
        probabilities = 1 / (self.vocabulary + 1)
        for n, weights in enumerate(self.weights, 1):
            estimate, buckets = self.estimate(batch, n)
            probabilities = probabilities + weights[buckets] * (
                estimate - probabilities
            )
        return probabilities

    def ratio_counts(self, batch: CountedDocuments) -> pa.Table:
        """Count tokens by bucket and binned ratio of the next order's estimate to the mixture."""
        estimate, buckets = self.estimate(batch, len(self.weights) + 1)
        ratios = np.clip(estimate / self.mix(batch), 2.0**-_OCTAVES, 2.0**_OCTAVES)
        bins = np.rint((np.log2(ratios) + _OCTAVES) * _BINS_PER_OCTAVE).astype(np.int64)
        return pa.table(
            np.unique(buckets * _NUM_BINS + bins, return_counts=True), ["cell", "count"]
        )

    def scores(self, batch: CountedDocuments) -> pa.Table:
        """Score each document."""
        counts = batch.counts[0]
        starts = np.cumsum(batch.lengths) - batch.lengths
        add_one_probs = (counts + 1) / (self.tokens + self.vocabulary + 1)
        return pa.table(
            {
                "doc_id": batch.doc_ids,
                "trained_on": batch.training,
                "n_tokens": batch.lengths,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(starts), self.tokens),
                "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
                "score": np.add.reduceat(np.log10(self.mix(batch)), starts),
            }
        )


@dataclass(frozen=True)
class _CountedBlocks:
    """Materialized blocks and their n-gram counts. ``deleted`` excludes the held-out counts."""

    blocks: DataFrame
    replies: DataFrame
    deleted: bool

    def map(
        self, func: Callable[[CountedDocuments], pa.Table], order: int, schema: str
    ) -> DataFrame:
        """Apply ``func`` to all documents in batches, with n-gram counts up to ``order``."""
        # The high bits of a block id hold its input partition, so repartitioning by them is as
        # balanced as the input. Hash partitioning a few large blocks would cause skew.
        input_partition = F.shiftright("sender", 33).cast("int")
        num_partitions = (self.blocks.agg(F.max(input_partition)).first()[0] or 0) + 1
        exclude_held_out = self.deleted

        def group_by_block(df: DataFrame) -> GroupedData:
            partitioned = df.withColumn("origin", input_partition).repartitionById(
                num_partitions, "origin"
            )
            return partitioned.groupBy("origin", "sender")

        def process_block(block_row: pa.Table, counts: pa.Table) -> pa.Table:
            tables = map(
                func, Block(block_row).counted(counts, order, exclude_held_out)
            )
            return pa.concat_tables(tables).combine_chunks()

        return (
            group_by_block(self.blocks)
            .cogroup(group_by_block(self.replies))
            .applyInArrow(process_block, schema)
        )


@dataclass(frozen=True)
class CorpusModel:
    """A model and the corpus it scores, both materialized in shared storage."""

    corpus: _CountedBlocks
    estimator: _Estimator

    @property
    def weights(self) -> np.ndarray:
        """Interpolation weights by order (starting at 1) and bit length of the context count."""
        return np.stack(self.estimator.weights)

    def scores(self) -> DataFrame:
        """Return one row of scores per input row.

        ``score`` is the log10 probability of the full text, and ``base_score`` is the same under an
        add-one smoothed unigram model. ``n_known`` is how many of the text's ``n_tokens`` occur in
        the training data, which has ``train_tokens`` tokens.
        """
        return self.corpus.map(self.estimator.scores, len(self.weights), _SCORES_SCHEMA)


def fit_corpus_model(
    documents: DataFrame, training: Column, order: int = 3, num_folds: int = 10
) -> CorpusModel:
    """Fit an n-gram model on the rows where ``training`` is true, to score every row's ``text``.

    Text is split on ASCII whitespace, A to Z are lower-cased, and an end token is appended, so null
    or blank text has one token. Long text is never truncated, and duplicate rows are counted and
    scored each time. ``doc_id`` is only passed through and may be null; other columns are ignored.
    Without training rows all scores are 0, and empty input gives empty output.

    One of ``num_folds`` folds of the training rows is held out to tune the weights. Folds are
    assigned by text hash, so exact duplicates cannot leak across the split.
    """
    held_out = F.xxhash64(null_to_empty()) % num_folds == 0
    blocks = materialize_blocks(documents, training, held_out)
    counts = materialize_counts(blocks, order)

    def sum_columns(df: DataFrame, *columns: str) -> list[int]:
        return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]

    def build_estimator(df: DataFrame) -> _Estimator:
        return _Estimator(
            *sum_columns(df, "train_tokens", "train_documents"), *vocab_size
        )

    vocab_size = sum_columns(counts.filter(F.col("n") == 1), "distinct")
    held_out_ids = materialize(
        blocks.filter("held_out").select("sender"), "held-out-blocks"
    )
    held_out_counts = materialize(
        counts.join(held_out_ids, "sender"), "held-out-counts"
    )
    held_out_blocks = _CountedBlocks(
        blocks.filter("held_out"), held_out_counts, deleted=True
    )
    estimator = build_estimator(blocks.filter(~F.col("held_out")))
    for n in range(1, order + 1):
        partial_counts = held_out_blocks.map(
            estimator.ratio_counts, n, "cell long, count long"
        )
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        histogram = np.zeros((_NUM_BUCKETS, _NUM_BINS))
        histogram.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        estimator = replace(
            estimator, weights=[*estimator.weights, _fit_bucket_weights(histogram)]
        )
    corpus = _CountedBlocks(blocks, counts, deleted=False)
    return CorpusModel(
        corpus, replace(build_estimator(blocks), weights=estimator.weights)
    )


def fit_mixture_weight(
    ratios: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9
) -> float:
    """Fit a two-component mixture weight by EM, given likelihood ``ratios`` and their ``counts``.

    A pseudocount of one per component keeps the weight strictly between 0 and 1.
    """
    weight, previous = 0.5, 0.0
    while abs(weight - previous) > tolerance:
        responsibilities = weight * ratios / (weight * ratios + 1 - weight)
        weight, previous = (counts @ responsibilities + 1) / (counts.sum() + 2), weight
    return weight


def _fit_bucket_weights(histogram: np.ndarray) -> np.ndarray:
    """Fit one weight per bucket. Unseen contexts get 0; empty buckets reuse the previous weight."""
    weights, weight = np.zeros(_NUM_BUCKETS), 0.5
    for bucket in range(1, _NUM_BUCKETS):
        if len(bins := np.flatnonzero(histogram[bucket])):
            weight = fit_mixture_weight(
                2 ** (bins / _BINS_PER_OCTAVE - _OCTAVES), histogram[bucket, bins]
            )
        weights[bucket] = weight
    return weights
