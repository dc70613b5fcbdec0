"""Byte-level BPE encoding and decoding with a given vocabulary.

A regex splits each text into pre-tokens, and each distinct pre-token is encoded in one of two ways.
A minimal perfect hash looks up those that match a vocabulary token exactly. The rest are merged
from their bytes, using a linked list of parts and a min-heap of adjacent pairs.
"""

import base64
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn.kernels.arrays import slices, to_ragged_lists
from trendlearn.llm.perfect_hash import PerfectHash
from trendlearn.llm.pre_tokens import split_texts
from trendlearn.llm.texts import chunk_slices, hash_strings, sanitize_text
from trendlearn.operators.distribution import broadcast_model

# Pre-tokenization regex of the public byte-level vocabularies with 50,000 ranks.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY = 2**21

# Pre-tokens are deduplicated across this many bytes. Larger values save merges but use more memory.
_SHARED_BYTES = 2**24
_PIECES_PER_BATCH = 2**15


class Vocabulary:
    """A BPE vocabulary. Lower ranks are merged first, and a token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        if max(ranks.values()) >= MAX_VOCABULARY:
            raise ValueError(f"Ranks must stay below {MAX_VOCABULARY} to be broadcast")
        self.ranks, self.pattern = ranks, pattern
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        keys = hash_strings(pa.array(list(ranks), pa.binary()))
        self.whole = PerfectHash.build(keys)
        self.id_in_slot = np.zeros(len(ranks), np.int32)
        self.id_in_slot[self.whole.slots(keys)] = list(ranks.values())

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one base64 token and its rank per line. Only the driver needs it."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield the row slice and token ids for each chunk of texts."""
        chunks = list(chunk_slices(texts))
        counts, pieces = zip(
            *(split_texts(texts[chunk], self.pattern) for chunk in chunks)
        )
        pieces = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
        distinct = pieces.dictionary
        ids_by_piece = pa.chunked_array(
            [
                self._resolve(distinct[batch])
                for batch in slices(len(distinct), _PIECES_PER_BATCH)
            ],
            pa.list_(pa.int32()),
        ).combine_chunks()
        offset = 0
        for chunk, piece_counts in zip(chunks, counts):
            bounds = np.cumsum([0, *piece_counts])
            ids = ids_by_piece.take(pieces.indices.slice(offset, bounds[-1]))
            offset += bounds[-1]
            yield chunk, pa.ListArray.from_arrays(ids.offsets.take(bounds), ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        rows = pc.list_parent_indices(id_lists).to_numpy()
        return pc.binary_join(to_ragged_lists(rows, tokens, len(id_lists)), b"")

    def _resolve(self, pieces: pa.Array) -> pa.ListArray:
        candidate_ids = self.id_in_slot[self.whole.slots(hash_strings(pieces))]
        hits = pc.equal(self.tokens.take(candidate_ids), pieces).to_numpy(
            zero_copy_only=False
        )
        get_rank = self.ranks.get
        lookups = zip(
            pieces.to_numpy(zero_copy_only=False), candidate_ids.tolist(), hits.tolist()
        )
        ids = [
            [rank] if hit else merge_bytes(piece, get_rank)
            for piece, rank, hit in lookups
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def merge_bytes(piece: bytes, get_rank: Callable[[bytes], int | None]) -> list[int]:
    """Apply BPE merges in O(n log n) time, lowest rank first and leftmost first on ties.

    Each part is identified by the offset of its first byte. A heap entry is skipped as stale if the
    pair at its start offset no longer ends at its recorded end offset.
    """
    size = len(piece)
    sentinel = size + 1
    next_start = [*range(1, sentinel), sentinel, sentinel]
    prev_start = [*range(-1, size)]
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, sentinel, start
        left_start = prev_start[start]
        right_end = next_start[end]
        if start and (rank := get_rank(piece[left_start:end])) is not None:
            heappush(heap, (rank, left_start, end))
        if end < size and (rank := get_rank(piece[start:right_end])) is not None:
            heappush(heap, (rank, start, right_end))
    ids, start = [], 0
    while start < size:
        end = next_start[start]
        ids.append(get_rank(piece[start:end]))
        start = end
    return ids


def encode(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without adding special tokens or shuffling.

    With ``round_trip``, the same pass also decodes the ids into the binary column ``decoded``. Null
    or empty text produces no ids, and long text is never truncated. Each input row produces one
    output row, so duplicates are preserved and empty input gives empty output. Other columns are
    preserved unless they share a name with an output column. Letters and digits follow Unicode 16.
    """
    new_columns = {"token_ids": "array<int>"} | (
        {"decoded": "binary"} if round_trip else {}
    )
    rows = documents.drop(*new_columns)
    # Pack the passthrough columns into one struct so that any column name is supported.
    passthrough = F.struct(rows["*"]).withField("text", F.lit(0)).alias("others")
    packed = rows.select(passthrough, sanitize_text().alias("text"))
    schema = ", ".join(
        [packed.drop("text").schema.toDDL(), *map(" ".join, new_columns.items())]
    )
    vocab_bc = broadcast_model(documents.sparkSession, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in chunk_slices(batch["text"], _SHARED_BYTES)
        )
        for chunk in chunks:
            for row_slice, ids in vocab_bc.value.encode(chunk["text"]):
                decoded = {"decoded": vocab_bc.value.decode(ids)} if round_trip else {}
                yield pa.record_batch(
                    {"others": chunk["others"][row_slice], "token_ids": ids, **decoded}
                )

    return (
        packed.mapInArrow(encode_batches, schema)
        .select("others.*", *new_columns)
        .drop("text")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, replacing it if it exists.

    The bytes may be invalid UTF-8 if the ids cover only part of a text. A null list decodes to
    empty bytes, and a list containing a null or unknown id decodes to null.
    """
    vocab_bc = broadcast_model(encoded.sparkSession, vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocab_bc.value.decode(id_lists)

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode_batch, "binary")("token_ids")
    )
