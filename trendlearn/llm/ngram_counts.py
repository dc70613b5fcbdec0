"""Compute corpus-wide counts for every document's n-grams, without exploding to a row per token.

Documents are stored in blocks of a few million tokens. Each block sends its distinct n-grams once,
as 64-bit hashes with local counts, partitioned by hash range. Each reducer sums the counts and
returns the totals in request order, so replies do not need to include the hashes. A frequent n-gram
therefore costs one entry per block. Nothing is pruned, broadcast or collected.

With many blocks and many partitions, messages would become tiny. Tree aggregation limits each task
to about ``fan_in`` senders: groups of senders are merged first and act as a single sender in the
next exchange.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlearn.llm.packing import pack, pack_ascending, unpack, unpack_ascending
from trendlearn.llm.texts import (
    chunk_slices_by_length,
    hash_strings,
    sanitize_text,
    run_starts,
    mix_bits,
    split_words,
)
from trendlearn.operators.distribution import union_all
from trendlearn.workspace import materialize

BLOCK_BYTES = 2**24
FAN_IN = 1024
KEYS_PER_TASK = 2**21

_TILE_TOKENS = 2**16

_BLOCK_SCHEMA = (
    "held_out boolean, doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, "
    "words binary, codes binary, tokens bigint, train_tokens bigint, train_documents bigint"
)
# Counts are stored in pairs: one over all training documents, one over the held-out subset.
_REQUEST_SCHEMA = "n bigint, part bigint, sender bigint, keys binary, counts binary"
_REPLY_SCHEMA = "n bigint, part bigint, sender bigint, counts binary, distinct bigint"


class CountedDocuments(NamedTuple):
    """A document batch with the corpus count of the n-gram ending at each token, for n from 1."""

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    counts: list[np.ndarray]


class Block:
    """One row of :func:`materialize_blocks`: a token stream with an end token per document."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self._row = row
        self.training = row["training"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        word_hashes = unpack_ascending(self._row["words"][0].as_py())
        keys = word_hashes[unpack(self._row["codes"][0].as_py()).view(np.int64)]
        for doc_slice, span in self._tiles():
            tokens = keys[span].copy()
            for length in range(1, n):
                keys[span] = (
                    mix_bits(
                        lag_within_documents(
                            keys[span], self.lengths[doc_slice], length
                        )
                    )
                    + tokens
                )
        return _factorize_keys(keys)

    def counted(
        self, replies: pa.Table, order: int, exclude_held_out: bool
    ) -> Iterator[CountedDocuments]:
        """Yield documents with counts from ``replies``, optionally subtracting held-out counts."""

        def lookup_counts(n: int) -> np.ndarray:
            indices = self.ngrams(n)[1]
            pairs = _concat_counts(
                replies.filter(pc.equal(replies["n"], n)).sort_by("part")
            )
            return (pairs[0] - pairs[1] if exclude_held_out else pairs[0])[indices]

        counts_by_order = [lookup_counts(n) for n in range(1, order + 1)]
        for doc_slice, span in self._tiles():
            counts = [counts[span].astype(np.int64) for counts in counts_by_order]
            doc_ids = self._row["doc_ids"][0].values[doc_slice]
            yield CountedDocuments(
                doc_ids, self.training[doc_slice], self.lengths[doc_slice], counts
            )

    def _tiles(self) -> Iterator[tuple[slice, slice]]:
        """Split the block at document boundaries, yielding (document slice, token slice) pairs."""
        offsets = np.cumsum([0, *self.lengths])
        tile_starts = run_starts(offsets[:-1] // _TILE_TOKENS).tolist()
        for start, end in pairwise([*tile_starts, len(self.lengths)]):
            yield slice(start, end), slice(offsets[start], offsets[end])


def lag_within_documents(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one token, using ``fill_value`` for the first token of each document."""
    lagged = np.roll(values, 1)
    lagged[np.cumsum(lengths) - lengths] = fill_value
    return lagged


def materialize_blocks(
    documents: DataFrame, training: Column, held_out: Column
) -> DataFrame:
    """Tokenise all texts into blocks with unique ids, storing held-out training rows separately."""
    training = F.coalesce(training, F.lit(False))
    blocks = documents.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        training.alias("training"),
        (training & held_out).alias("held_out"),
    ).mapInArrow(_build_blocks, _BLOCK_SCHEMA)
    return materialize(
        blocks.withColumn("sender", F.monotonically_increasing_id()), "token-blocks"
    )


def materialize_counts(
    blocks: DataFrame,
    order: int,
    fan_in: int = FAN_IN,
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Materialise the replies consumed by :meth:`Block.counted`, keyed by ``sender``.

    For each ``n``, the ``distinct`` column sums to the number of distinct n-grams seen in training.
    Orders are counted sequentially, so only one order's shuffle files are on disk at a time.
    """
    num_senders, num_tokens = blocks.agg(
        F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))
    ).first()

    def get_partition_bits(num_senders: int) -> int:
        num_groups = max(math.ceil(num_senders / fan_in), 1)
        return (num_tokens // num_groups // keys_per_task).bit_length()

    def exchange_counts(requests: DataFrame, num_senders: int) -> DataFrame:
        if num_senders <= fan_in:
            replies = requests.groupBy("n", "part").applyInArrow(
                _reply_with_totals, _REPLY_SCHEMA
            )
            return materialize(replies, "ngram-counts")
        num_groups = math.ceil(num_senders / fan_in)
        bits = get_partition_bits(num_groups)
        group = F.pmod(F.xxhash64("sender"), F.lit(num_groups))
        grouped = requests.withColumn("group", group).groupBy("n", "part", "group")
        merged = grouped.applyInArrow(
            lambda messages: _merge_requests(messages, bits), _REQUEST_SCHEMA
        )
        parent_partition = F.shiftright("part", bits - get_partition_bits(num_senders))
        totals = exchange_counts(merged, num_groups).withColumn(
            "wider", parent_partition
        )
        cogrouped = grouped.cogroup(totals.groupBy("n", "wider", "sender"))
        return materialize(
            cogrouped.applyInArrow(_propagate_totals, _REPLY_SCHEMA), "ngram-counts"
        )

    def count_ngrams(n: int) -> DataFrame:
        build_requests = partial(
            _build_initial_requests, n=n, bits=get_partition_bits(num_senders)
        )
        return exchange_counts(
            blocks.mapInArrow(build_requests, _REQUEST_SCHEMA), num_senders
        )

    # The highest order needs the most disk space, so count it before any replies are stored.
    return union_all(map(count_ngrams, range(order, 0, -1)))


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for held_out in (False, True):
            indices = np.flatnonzero(
                batch["held_out"].to_numpy(zero_copy_only=False) == held_out
            )
            sizes = pc.binary_length(batch["text"]).to_numpy()[indices]
            for span in chunk_slices_by_length(sizes, BLOCK_BYTES):
                chunks = (
                    indices[span][chunk]
                    for chunk in chunk_slices_by_length(sizes[span])
                )
                texts = (batch["text"].take(chunk_indices) for chunk_indices in chunks)
                yield _block(batch.drop_columns("text").take(indices[span]), texts)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary hashes, each token's vocabulary index, and the token count per text.

    The end token is represented by the empty string.
    """
    words, doc_indices = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    counts = np.bincount(doc_indices, minlength=len(texts))
    hashes = np.append(hash_strings(encoded.dictionary), hash_strings(pa.array([""])))
    codes = np.insert(encoded.indices.to_numpy(), np.cumsum(counts), len(hashes) - 1)
    return hashes, codes, counts + 1


def _block(rows: pa.RecordBatch, texts: Iterator[pa.Array]) -> pa.RecordBatch:
    """Dictionary-encode chunked texts into one block, assigning small codes to frequent words."""
    vocabularies, chunk_codes, chunk_lengths = zip(*map(_tokenize, texts))
    hashes, indices = _factorize_keys(np.concatenate(vocabularies))
    starts = np.cumsum([0, *map(len, vocabularies)])
    codes = np.concatenate(
        [indices[start + codes] for start, codes in zip(starts, chunk_codes)]
    )
    lengths = np.concatenate(chunk_lengths)
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    training = rows["training"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "held_out": rows["held_out"][:1],
            "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
            "training": [training],
            "lengths": [lengths],
            "words": [pack_ascending(hashes[by_frequency])],
            "codes": [pack(np.argsort(by_frequency)[codes])],
            "tokens": [len(codes)],
            "train_tokens": [lengths[training].sum()],
            "train_documents": [training.sum()],
        }
    )


def _build_initial_requests(
    batches: Iterator[pa.RecordBatch], n: int, bits: int
) -> Iterator[pa.RecordBatch]:
    def build_block_requests(row: pa.RecordBatch) -> pa.RecordBatch:
        block = Block(row)
        keys, indices = block.ngrams(n)
        counts = np.zeros((2, len(keys)), np.uint32)
        np.add.at(
            counts[0], indices[np.repeat(block.training, block.lengths)], np.uint32(1)
        )
        counts[1] = counts[0] * row["held_out"][0].as_py()
        return _partition_requests(n, row["sender"][0].as_py(), keys, counts, bits)

    for batch in batches:
        for i in range(len(batch)):
            yield build_block_requests(batch.slice(i, 1))


def _partition_requests(
    n: int, sender: int, keys: np.ndarray, counts: np.ndarray, bits: int
) -> pa.RecordBatch:
    """Partition sorted keys by their leading ``bits``, building one message per partition."""
    partition_ids = (keys >> (64 - bits)).view(np.int64)
    starts = run_starts(partition_ids)
    spans = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    return pa.record_batch(
        {
            "n": [n] * len(spans),
            "part": partition_ids[starts],
            "sender": [sender] * len(spans),
            "keys": [pack_ascending(keys[span]) for span in spans],
            "counts": [pack(counts[:, span]) for span in spans],
        }
    )


class _RequestAggregator:
    """Sums counts by key across the requests received by one task."""

    def __init__(self, messages: pa.Table):
        self.messages = messages
        self.keys, self.places = _factorize_keys(
            np.concatenate(
                [unpack_ascending(packed.as_py()) for packed in messages["keys"]]
            )
        )
        self.sums = np.zeros((2, len(self.keys)), np.uint64)
        for indices, pairs in self._each():
            for sums, counts in zip(self.sums, pairs):
                sums[indices] += counts

    def replies(self, totals: np.ndarray, num_distinct: int) -> pa.Table:
        """Build a reply per request. Held-out totals are needed only where it has such counts."""
        packed = [
            pack([totals[0, indices], totals[1, indices] * (pairs[1] > 0)])
            for indices, pairs in self._each()
        ]
        return (
            self.messages.select(["n", "part", "sender"])
            .append_column("counts", pa.array(packed))
            .append_column(
                "distinct", pa.array([num_distinct] + [0] * (len(packed) - 1))
            )
        )

    def _each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each request's indices into the distinct keys, along with its count pairs."""
        offset = 0
        for pairs in map(_unpack_count_pairs, self.messages["counts"]):
            yield self.places[offset : offset + pairs.shape[1]], pairs
            offset += pairs.shape[1]


def _reply_with_totals(messages: pa.Table) -> pa.Table:
    aggregator = _RequestAggregator(messages)
    return aggregator.replies(aggregator.sums, np.count_nonzero(aggregator.sums[0]))


def _merge_requests(messages: pa.Table, bits: int) -> pa.Table:
    aggregator = _RequestAggregator(messages)
    n = messages["n"][0].as_py()
    group = messages["group"][0].as_py()
    return pa.table(
        _partition_requests(n, group, aggregator.keys, aggregator.sums, bits)
    )


def _propagate_totals(messages: pa.Table, totals: pa.Table) -> pa.Table:
    num_distinct = pc.sum(totals["distinct"]).as_py()
    return _RequestAggregator(messages).replies(
        _concat_counts(totals.sort_by("part")), num_distinct
    )


def _unpack_count_pairs(packed: pa.Scalar) -> np.ndarray:
    pairs = unpack(packed.as_py()).reshape(2, -1)
    return pairs.astype(np.min_scalar_type(pairs.max()))


def _concat_counts(messages: pa.Table) -> np.ndarray:
    return np.hstack([_unpack_count_pairs(packed) for packed in messages["counts"]])


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each input key's index into them. Sorts ``keys`` in place."""
    order = np.argsort(keys).astype(np.int32)
    keys.sort()
    is_new = np.concatenate([[True], keys[1:] != keys[:-1]])
    indices = np.empty(len(keys), np.int32)
    indices[order] = np.cumsum(is_new, dtype=np.int32)
    indices -= 1
    return keys[is_new], indices
