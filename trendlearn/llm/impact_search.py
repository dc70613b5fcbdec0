"""Exact top-k by integer inner product, using score-at-a-time search (Anh and Moffat, 2006).

Each dimension has a posting list of rows, split into segments of equal impact (the magnitude of the
quantised component). A query adds segments to its accumulators in descending order of their impact
on the score. The first unread segment of each list bounds how much a score can still change. The
query terminates early once that bound prunes all but a few rows, then rescores the remaining
candidates exactly.

Each block of rows has its own index and is paired with each block of queries once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn.llm import vector_search
from trendlearn.workspace import materialize

# Once at most this fraction of the rows is undecided, rescoring is cheaper than scanning further.
_RESCORED_SHARE = 1 / 16
_MAX_SCORE = 2.0**61


class ImpactIndex:
    """Impact-ordered posting lists over the rows of an integer matrix."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        columns = np.ascontiguousarray(vectors.T)
        self.postings = np.argsort(-np.abs(columns), axis=1)
        # A sentinel 0 ends each list's last segment and serves as the bound for an exhausted list.
        self.values = np.pad(
            np.take_along_axis(columns, self.postings, axis=1), [(0, 0), (0, 1)]
        )
        impacts = np.abs(self.values)
        self.segment_list, last = np.nonzero(impacts[:, :-1] != impacts[:, 1:])
        self.segment_impact = impacts[self.segment_list, last]
        self.segment_end = last + 1

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` rows, breaking ties by lowest index."""
        candidates = self.possible_members(query, k)
        scores = self.vectors[candidates] @ query
        best = np.argsort(-scores, kind="stable")[:k]
        return candidates[best], scores[best]

    def possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the sorted indices of the rows that could still be in the top ``k``.

        Pruning is attempted each time the impact cutoff halves. The current top rows are scored
        exactly, and their minimum score is the threshold that a candidate must be able to reach.
        """
        num_rows, num_lists = self.vectors.shape
        if num_rows <= k:
            return np.arange(num_rows)
        weights = np.abs(query)
        impacts = weights[self.segment_list] * self.segment_impact
        accumulators = np.zeros(num_rows, np.int64)
        cursors = np.zeros(num_lists, np.intp)
        impact_cutoff = impacts.max(initial=0)
        while True:
            impact_cutoff //= 2
            selected = impacts > impact_cutoff
            next_cursors = cursors.copy()
            np.maximum.at(
                next_cursors, self.segment_list[selected], self.segment_end[selected]
            )
            for dim in np.flatnonzero(next_cursors > cursors):
                segments = dim, slice(cursors[dim], next_cursors[dim])
                contributions = self.values[segments] * query[dim]
                np.add.at(accumulators, self.postings[segments], contributions)
            cursors = next_cursors

            max_remaining = weights @ np.abs(self.values[np.arange(num_lists), cursors])
            top_rows = np.argpartition(accumulators, -k)[-k:]
            threshold = (self.vectors[top_rows] @ query).min()
            candidates = np.flatnonzero(accumulators >= threshold - max_remaining)
            if not max_remaining or len(candidates) <= k + num_rows * _RESCORED_SHARE:
                return candidates


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    scale: int = 256,
    queries_per_block: int = 512,
    values_per_block: int = 2**21,
) -> DataFrame:
    """Find each query's ``k`` highest inner products of ``floor(scale * x)``, or all if fewer.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. See :mod:`vector_search` for how
    nulls, ties, duplicates and empty tables are handled; zero vectors are included. Raises
    ``ValueError`` if a score could overflow 64 bits. The block sizes bound memory use and do not
    affect the results.
    """
    quantised = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    queries = vector_search.filter_valid_vectors(queries).withColumn(
        "embedding", quantised
    )
    rows = vector_search.filter_valid_vectors(rows).withColumn("embedding", quantised)
    queries, candidates = materialize(
        queries, "queries"
    ), vector_search.materialize_candidates(rows, k)

    magnitudes = F.transform("embedding", lambda value: F.abs(value.cast("double")))
    maxima = F.max(F.size("embedding")), F.max(F.array_max(magnitudes))
    width, max_abs = (
        value or 1 for value in candidates.union(queries).agg(*maxima).first()
    )
    if width * max_abs**2 > _MAX_SCORE:
        raise ValueError(
            "The components are too large for 64-bit scores; lower the scale"
        )

    grid = {
        "cell": F.lit(0),
        "query_blocks": F.lit(queries.count() // queries_per_block + 1),
        "row_blocks": F.lit(candidates.count() * width // values_per_block + 1),
    }
    inputs = queries.withColumns(grid), candidates.withColumns(grid)
    matches = vector_search.search_blocks(
        *inputs, partial(_search_block, k=k, width=width), "long"
    )
    return vector_search.top_k_per_query(matches, k)


def _search_block(queries: pa.Table, rows: pa.Table, *, k: int, width: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    index = ImpactIndex(
        vector_search.to_padded_matrix(rows["embedding"], width, np.int64)
    )
    # Fetch k + 1 rows, since one of them may be a self-match.
    top_rows, scores = np.zeros((2, len(queries), min(k + 1, len(rows))), np.int64)
    for i, query in enumerate(
        vector_search.to_padded_matrix(queries["embedding"], width, np.int64)
    ):
        top_rows[i], scores[i] = index.top(query, k + 1)
    ids = rows["vec_id"].to_numpy()[top_rows]
    query_ids = np.broadcast_to(queries["vec_id"].to_numpy()[:, None], ids.shape)
    not_self = ids != query_ids
    return pa.table(
        {
            "query_id": query_ids[not_self],
            "vec_id": ids[not_self],
            "score": scores[not_self],
        }
    )
