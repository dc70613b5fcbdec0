"""Exact cosine similarity ranking of the candidates within a single task."""

import numpy as np
import pyarrow as pa

from trendlearn.kernels.arrays import index_within_run, slices
from trendlearn.llm.vector_search import to_padded_matrix

_TILE_VALUES = 2**20
# Rounding error in matrix products varies between rows, but stays well below this tolerance.
_ROUNDING_TOLERANCE = 1e-12


class Vectors:
    """Non-zero vectors in double precision, with their ids and L2 norms."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, width: int):
        matrix = to_padded_matrix(rows["embedding"], width, np.float64)
        self.ids = rows["vec_id"].to_numpy()
        # Scaling by a power of two preserves cosines and avoids overflow or underflow in the norms.
        self.values = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.lengths = np.sqrt(np.einsum("ij,ij->i", self.values, self.values))

    def units(self, rows: np.ndarray | slice) -> np.ndarray:
        """Return the selected vectors normalized to unit length."""
        return self.values[rows] / self.lengths[rows, None]


class TopKAccumulator:
    """Tracks each query's ``k`` nearest neighbours among the rows seen, in bounded memory."""

    def __init__(self, queries: Vectors, rows: Vectors, k: int):
        self.queries, self.rows, self.k = queries, rows, k
        self.bars = np.full(len(queries.ids), -2.0)
        self.pairs = [np.zeros(0, np.int64)]
        self.unsettled = 0

    def offer(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Compare the selected queries and rows, and buffer the pairs that may be in the top k."""
        unit_queries = self.queries.units(queries)
        for tile in slices(len(rows), _TILE_VALUES // max(unit_queries.shape) + 1):
            cosines = (
                unit_queries
                @ self.rows.values[rows[tile]].T
                / self.rows.lengths[rows[tile]]
            )
            cosines[self.queries.ids[queries, None] == self.rows.ids[rows[tile]]] = (
                -np.inf
            )
            if cosines.shape[1] >= self.k:
                kth_best = np.partition(cosines, -self.k)[:, -self.k]
                self.bars[queries] = np.maximum(
                    self.bars[queries], kth_best - _ROUNDING_TOLERANCE
                )
            query_indices, row_indices = np.nonzero(cosines >= self.bars[queries, None])
            self.pairs.append(queries[query_indices] << 32 | rows[tile][row_indices])
            self.unsettled += len(query_indices)
            if self.unsettled > _TILE_VALUES:
                self.best()

    def best(self) -> pa.Table:
        """Rescore each buffered pair separately so equal vectors tie; keep each query's top k."""
        pairs = np.unique(np.concatenate(self.pairs))
        queries, rows = pairs >> 32, pairs & (2**32 - 1)
        scores = np.zeros(len(pairs))
        for batch in slices(len(pairs), _TILE_VALUES // self.rows.values.shape[1] + 1):
            left = self.queries.values[queries[batch]]
            right = self.rows.values[rows[batch]]
            scores[batch] = np.einsum("ij,ij->i", left, right)
        scores /= self.queries.lengths[queries] * self.rows.lengths[rows]
        query_ids = self.queries.ids[queries]
        vec_ids = self.rows.ids[rows]
        order = np.lexsort((vec_ids, -scores, queries))
        top = order[index_within_run(queries[order]) < self.k]
        self.pairs, self.unsettled = [pairs[top]], 0
        return pa.table(
            {"query_id": query_ids[top], "vec_id": vec_ids[top], "score": scores[top]}
        )
