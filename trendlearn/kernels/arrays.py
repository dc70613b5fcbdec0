"""Conversions between Arrow list columns and NumPy matrices, plus row indexing helpers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_VALUES_PER_SLICE = 2**18


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a column of equal-length arrays as a matrix with one row per array."""
    values = pc.list_flatten(vectors)
    lengths = pc.min_max(pc.list_value_length(vectors))
    if vectors.null_count or values.null_count or lengths["min"] != lengths["max"]:
        raise ValueError("Vectors must be equally long and free of nulls")
    return values.to_numpy().reshape(len(vectors), lengths["max"].as_py() or 0)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def pack_vectors(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row to binary: uint8 for integer rows within its range, otherwise float64.

    Spark copies binary values in bulk, whereas it converts arrays element by element.
    """

    def to_binary(dtype: type) -> pa.BinaryArray:
        return _row_bytes(matrix.astype(dtype, copy=False)).cast(pa.binary())

    if matrix.dtype.kind not in "iu":
        return to_binary(np.float64)
    fits_uint8 = (matrix.min(axis=1) >= 0) & (
        matrix.max(axis=1) <= np.iinfo(np.uint8).max
    )
    uint8_rows = to_binary(np.uint8)
    return (
        uint8_rows
        if fits_uint8.all()
        else pc.if_else(fits_uint8, uint8_rows, to_binary(np.float64))
    )


def unpack_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column or :func:`pack_vectors` output to a matrix with ``width`` columns."""
    if vectors.type not in (pa.binary(), pa.large_binary()):
        return to_matrix(vectors)
    is_uint8 = pc.binary_length(vectors).to_numpy() == width
    matrix = np.empty((len(vectors), width), np.uint8 if is_uint8.all() else np.float64)
    for chunk in row_slices(matrix):
        for dtype, mask in (
            (np.uint8, is_uint8[chunk]),
            (np.float64, ~is_uint8[chunk]),
        ):
            rows = vectors[chunk].filter(mask).to_numpy(zero_copy_only=False)
            matrix[chunk][mask] = np.frombuffer(b"".join(rows), dtype).reshape(
                -1, width
            )
    return matrix


def to_ragged_lists(
    row_idx: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into ``num_rows`` lists by ``row_idx``, which must be sorted ascending."""
    offsets = np.searchsorted(row_idx, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def slices(length: int, step: int) -> Iterator[slice]:
    """Split ``range(length)`` into consecutive slices of at most ``step`` elements."""
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def row_slices(matrix: np.ndarray) -> Iterator[slice]:
    """Split a matrix into row slices that limit temporary copies to a few megabytes."""
    return slices(len(matrix), max(1, _MAX_VALUES_PER_SLICE // max(1, matrix.shape[1])))


def index_within_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Dictionary-encode rows as zero-based integer codes, in order of first appearance."""
    return _row_bytes(matrix).dictionary_encode().indices.to_numpy().astype(np.int64)


def first_k_duplicates(matrix: np.ndarray, row_idx: np.ndarray, k: int) -> np.ndarray:
    """Return the positions in ``row_idx`` of the first ``k`` occurrences of each vector.

    Later duplicates can never be among the ``k`` nearest neighbours.
    """
    # Duplicates share a checksum, so only compare rows whose checksum occurs more than k times.
    hash_weights = (
        np.random.default_rng(0).integers(2**63, size=matrix.shape[1], dtype=np.uint64)
        | 1
    )
    bits = matrix.view(f"u{matrix.itemsize}")
    checksums = np.concatenate(
        [bits[chunk] @ hash_weights for chunk in row_slices(bits)]
    )
    _, inverse, counts = np.unique(
        checksums[row_idx], return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(counts[inverse] > k)
    codes = factorize_rows(matrix[row_idx[candidates]])
    order = np.argsort(codes, kind="stable")
    return np.delete(
        np.arange(len(row_idx)), candidates[order[index_within_run(codes[order]) >= k]]
    )


def _row_bytes(matrix: np.ndarray) -> pa.FixedSizeBinaryArray:
    matrix = np.ascontiguousarray(matrix)
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(row_type, len(matrix), [None, pa.py_buffer(matrix)])
