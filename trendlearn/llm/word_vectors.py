"""Word vectors trained by random indexing (Kanerva et al., 2000), with per-text pooling.

Each word has a fixed, sparse random index vector derived from its hash. Its learned vector is the
sum of the index vectors of adjacent words across the corpus. Vectors are also learned for word
shapes, such as ``Aa,`` or ``A!``, so rare words still get an informative representation. Words
and shapes are hashed into the buckets of a fixed-size table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trendlearn.kernels.arrays import slices
from trendlearn.llm.texts import (
    chunk_slices,
    hash_strings,
    sanitize_text,
    run_starts,
    mix_bits,
    split_words,
)
from trendlearn.models.batches import sum_matrices
from trendlearn.models.storage import Storable

# The non-zero entries of an index vector. Each entry's position comes from 16 bits of a hash.
_INDEX_ENTRIES = (1, -1, 1, -1)
_VIEWS = ("word", "shape")
_WORDS_PER_BATCH = 2**13


@dataclass(frozen=True)
class WordVectors(Storable):
    """Unit vectors indexed by view and hash bucket. Empty buckets hold zero vectors."""

    vectors: np.ndarray

    @property
    def pooled_width(self) -> int:
        """The number of features that :meth:`pool` returns per text."""
        return len(_VIEWS) * (self.vectors.shape[2] + 2) + 1

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool all word vectors of each text into a feature vector.

        Each view contributes the mean vector, its norm, and the mean squared distance between
        consecutive words; the last two capture repetitiveness. The log word count is appended.
        """
        views, word_ids, text_ids = _hash_words(texts)
        counts = np.bincount(text_ids, minlength=len(texts))[:, None]
        features = []
        for table, hashes in zip(self.vectors, views):
            sums, sq_dists = _sum_by_text(
                table,
                _bucket_indices(hashes, len(table))[word_ids],
                text_ids,
                len(texts),
            )
            means = sums / np.maximum(counts, 1)
            norms = np.linalg.norm(means, axis=1, keepdims=True)
            features += [means, norms, sq_dists[:, None] / np.maximum(counts - 1, 1)]
        return np.hstack([*features, np.log1p(counts)]).astype(np.float32)


def fit_word_vectors(
    documents: DataFrame, num_buckets: int = 2**15, width: int = 32
) -> WordVectors:
    """Fit vectors on all words in ``text`` in a single pass, treating null texts as empty.

    Tasks accumulate integers, so the result is independent of partitioning. Only one
    ``num_buckets`` by ``width`` table per view is collected.
    """
    shape = (len(_VIEWS), num_buckets, width)

    def sum_context_vectors(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(shape, np.int32)
        for chunk in chunk_slices(batch["text"]):
            _accumulate_context_vectors(sums, batch["text"][chunk])
        return sums.reshape(-1, width)

    texts = documents.select(sanitize_text().alias("text"))
    sums = sum_matrices(texts, sum_context_vectors, (len(_VIEWS) * num_buckets, width))
    norms = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return WordVectors((sums / norms).astype(np.float32).reshape(shape))


def _accumulate_context_vectors(sums: np.ndarray, texts: pa.Array) -> None:
    views, word_ids, text_ids = _hash_words(texts)
    same_text = text_ids[1:] == text_ids[:-1]
    left = word_ids[:-1][same_text]
    right = word_ids[1:][same_text]
    words = np.concatenate([left, right])
    neighbors = np.concatenate([right, left])
    for table, hashes in zip(sums, views):
        num_buckets, width = table.shape
        row_offsets = _bucket_indices(hashes, num_buckets)[words] * width
        for entry, sign in enumerate(_INDEX_ENTRIES):
            columns = _bucket_indices(mix_bits(hashes) >> (16 * entry), width)
            np.add.at(
                table.reshape(-1), row_offsets + columns[neighbors], np.int32(sign)
            )


def _sum_by_text(
    table: np.ndarray, buckets: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each text's vectors and squared distances between adjacent ones, in bounded batches."""
    prev_buckets = np.roll(buckets, 1)
    text_starts = run_starts(text_ids)
    prev_buckets[text_starts] = buckets[text_starts]
    sums = np.zeros((num_texts, table.shape[1]))
    sq_dists = np.zeros(num_texts)
    for batch in slices(len(buckets), _WORDS_PER_BATCH):
        vectors = table.take(buckets[batch], axis=0)
        deltas = vectors - table.take(prev_buckets[batch], axis=0)
        starts = run_starts(text_ids[batch])
        sums[text_ids[batch][starts]] += np.add.reduceat(
            vectors, starts, dtype=np.float64
        )
        sq_dists += np.bincount(
            text_ids[batch], np.einsum("ij,ij->i", deltas, deltas), num_texts
        )
    return sums, sq_dists


def _hash_words(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the vocabulary's word and shape hashes, plus each token's word id and text index."""
    words, text_ids = split_words(texts)
    encoded = words.dictionary_encode()
    views = [hash_strings(encoded.dictionary), _shape_hashes(encoded.dictionary)]
    return views, encoded.indices.to_numpy().astype(np.intp), text_ids


def _shape_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape: its runs of uppercase, other letters, digits and each symbol."""
    byte_to_class = np.arange(256, dtype=np.uint64)
    for first, last in ("AZ", "az", "09"):
        byte_to_class[ord(first) : ord(last) + 1] = ord(first)
    byte_to_class[0x80:] = ord("a")

    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
        0
    ].as_py()
    char_classes = byte_to_class[np.frombuffer(f" {joined}".encode(), np.uint8)]
    runs = char_classes[run_starts(char_classes)]
    starts = np.flatnonzero(runs == ord(" "))
    positions = np.arange(len(runs)) - np.repeat(
        starts, np.diff(starts, append=len(runs))
    )
    return np.add.reduceat(mix_bits(positions.astype(np.uint64) << 8 | runs), starts)[
        : len(words)
    ]


def _bucket_indices(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (hashes % num_buckets).astype(np.intp)
