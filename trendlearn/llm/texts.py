"""Text column utilities for chunked processing, word tokenization and hashing."""

from collections.abc import Callable, Iterator
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlearn.kernels.arrays import slices

CHUNK_BYTES = 2**19

# Per-row overhead added to each text's length, which also caps the number of rows in a chunk.
_ROW_BYTES = 128
_OBJECTS_PER_BATCH = 2**14


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield balanced slices of up to about ``chunk_bytes``. A long text ends its chunk, unsplit."""
    return chunk_slices_by_length(pc.binary_length(texts).to_numpy(), chunk_bytes)


def chunk_slices_by_length(
    lengths: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Compute the same slices as :func:`chunk_slices` from text lengths in bytes."""
    lengths = lengths.astype(np.int64) + _ROW_BYTES
    target_size = lengths.sum() // (lengths.sum() // chunk_bytes + 1) + 1
    starts = run_starts((np.cumsum(lengths) - lengths) // target_size)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(lengths)]))


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``function`` to chunks of texts in an Arrow UDF, after :func:`sanitize_text`."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in chunk_slices(texts)]
        )

    return F.arrow_udf(process_batch, result_type)(sanitize_text(text))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words in order and their row indices."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(token_lists).filter(non_empty).to_numpy(),
    )


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value's bytes."""
    batches = (
        values[batch].cast(pa.binary())
        for batch in slices(len(values), _OBJECTS_PER_BATCH)
    )
    encoded = chain.from_iterable(
        batch.to_numpy(zero_copy_only=False) for batch in batches
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(values)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)
