"""Per-task kernels that compare a batch of queries with one block of training examples.

Each kernel is built from the block, an Arrow table of ``sample_id``, ``label`` and ``features``,
and then called with query tables. Spark merges the per-block results. Training vectors are
deduplicated before computing distances, so a block with many duplicates costs no more than others.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendlearn.kernels.arrays import (
    factorize_rows,
    first_k_duplicates,
    slices,
    to_matrix,
    to_ragged_lists,
)
from trendlearn.kernels.distances import (
    TILE_QUERIES,
    Matches,
    PointSet,
    find_entries_within_bounds,
)

# Optional query column: the maximum squared distance to a neighbour.
DISTANCE_LIMIT_COLUMN = "_limit"

# Query column for grouped searches: an array of the groups to search for neighbours.
GROUPS_COLUMN = "_groups"

# The square root amplifies the error of small estimates, so those within this many error margins
# of zero are recomputed exactly.
_NEAR_ZERO_MARGINS = 1e7


class NearestSearch:
    """Adds ``neighbors``: the ``k`` nearest examples, ordered by squared distance and then id.

    With ``group_by``, a query is compared only with examples whose value in that column appears in
    the query's ``GROUPS_COLUMN``.
    """

    def __init__(self, block: pa.Table, k: int, group_by: str | None = None):
        order = _argsort_by_id(block)
        points = to_matrix(block["features"])
        groups = block[group_by].to_numpy() if group_by else np.zeros(len(points))
        self._k = k
        self._grouped = group_by is not None
        self._ids = block["sample_id"].take(order).combine_chunks()
        self._labels = block["label"].take(order).combine_chunks()
        self._parts = {}
        for group, row_idx in _group_rows_by_value(groups[order]).items():
            row_idx = row_idx[first_k_duplicates(points, order[row_idx], k)]
            self._parts[group] = row_idx, PointSet(points[order[row_idx]])

    def __call__(self, queries: pa.Table) -> pa.Table:
        vectors = to_matrix(queries["features"])
        columns = queries.column_names
        limits = (
            queries[DISTANCE_LIMIT_COLUMN].to_numpy()
            if DISTANCE_LIMIT_COLUMN in columns
            else np.full(len(vectors), np.inf)
        )
        query_groups = (
            to_matrix(queries[GROUPS_COLUMN])
            if self._grouped
            else np.zeros((len(vectors), 1))
        )
        matches = []
        for group, flat_idx in _group_rows_by_value(query_groups.ravel()).items():
            if group in self._parts:
                row_idx, points = self._parts[group]
                query_rows = flat_idx // query_groups.shape[1]
                query_idx, point_idx, sq_distances = points.nearest(
                    vectors[query_rows], self._k, limits[query_rows]
                )
                matches.append(
                    Matches(query_rows[query_idx], row_idx[point_idx], sq_distances)
                )
        query_idx, point_idx, sq_distances = Matches.concat(matches).closest(self._k)
        neighbors = pa.StructArray.from_arrays(
            [sq_distances, self._ids.take(point_idx), self._labels.take(point_idx)],
            ["squared_distance", "sample_id", "label"],
        )
        return queries.append_column(
            "neighbors", to_ragged_lists(query_idx, neighbors, len(vectors))
        )


class CloserCount:
    """Adds ``closer``: the number of examples ranked ahead of each query's ``neighbor_id``.

    ``DISTANCE_LIMIT_COLUMN`` holds the squared distance to that neighbour. Ties are broken by id,
    and ids must be numeric.
    """

    def __init__(self, block: pa.Table):
        block = block.take(_argsort_by_id(block))
        self._ids = block["sample_id"].to_numpy()
        self._points, codes = _deduplicate_points(to_matrix(block["features"]))
        self._copies = np.bincount(codes)
        self._rows_by_code = np.sort(codes * len(codes) + np.arange(len(codes)))

    def __call__(self, queries: pa.Table) -> pa.Table:
        vectors = to_matrix(queries["features"])
        limits = queries[DISTANCE_LIMIT_COLUMN].to_numpy()
        id_ranks = np.searchsorted(
            self._ids, queries["neighbor_id"].fill_null(0).to_numpy()
        )
        counts = [
            self._count(vectors[chunk], limits[chunk], id_ranks[chunk])
            for chunk in slices(len(vectors), TILE_QUERIES)
        ]
        return queries.append_column("closer", pa.array(np.concatenate(counts)))

    def _count(
        self, vectors: np.ndarray, limits: np.ndarray, id_ranks: np.ndarray
    ) -> np.ndarray:
        counts = np.zeros(len(vectors), np.int64)
        if not len(self._ids):
            return counts
        margin, tiles = self._points.estimate(vectors)
        for chunk, tile in tiles:
            query_idx, point_idx, sq_distances = find_entries_within_bounds(
                tile, chunk.start, limits + margin
            )
            near_limit = sq_distances >= (limits - margin)[query_idx]
            sq_distances[near_limit] = self._points.measure(
                vectors, query_idx[near_limit], point_idx[near_limit]
            )
            is_closer = sq_distances < limits[query_idx]
            is_tied = sq_distances == limits[query_idx]
            np.add.at(counts, query_idx[is_closer], self._copies[point_idx[is_closer]])
            np.add.at(
                counts,
                query_idx[is_tied],
                self._copies_among(point_idx[is_tied], id_ranks[query_idx[is_tied]]),
            )
        return counts

    def _copies_among(
        self, point_idx: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Count each point's occurrences in the first ``prefix_lengths`` rows, ordered by id."""
        start = point_idx * len(self._ids)
        sorted_keys = self._rows_by_code
        return np.searchsorted(sorted_keys, start + prefix_lengths) - np.searchsorted(
            sorted_keys, start
        )


class DistanceStats:
    """Aggregates pairwise distances into a count, sum, minimum and maximum per label pair."""

    SCHEMA = pa.schema(
        {
            "test_label": pa.int32(),
            "train_label": pa.int32(),
            "pairs": pa.int64(),
            "sum_distance": pa.float64(),
            "min_distance": pa.float64(),
            "max_distance": pa.float64(),
        }
    )

    def __init__(self, block: pa.Table):
        points = to_matrix(block["features"])
        self._classes = {}
        for label, row_idx in _group_rows_by_value(block["label"].to_numpy()).items():
            unique_points, codes = _deduplicate_points(points[row_idx])
            self._classes[label] = unique_points, np.bincount(codes).astype(float)

    def __call__(self, queries: pa.Table) -> pa.Table:
        vectors = to_matrix(queries["features"])
        partial_stats = [
            {"test_label": test_label, "train_label": train_label}
            | self._totals(vectors[query_rows[chunk]], points, point_counts)
            for test_label, query_rows in _group_rows_by_value(
                queries["label"].to_numpy()
            ).items()
            for chunk in slices(len(query_rows), TILE_QUERIES)
            for train_label, (points, point_counts) in self._classes.items()
        ]
        return pa.Table.from_pylist(partial_stats, self.SCHEMA)

    @staticmethod
    def _totals(
        vectors: np.ndarray, points: PointSet, point_counts: np.ndarray
    ) -> dict[str, float]:
        sum_distance = 0.0
        min_distance = np.inf
        max_distance = 0.0
        margin, tiles = points.estimate(vectors)
        for chunk, tile in tiles:
            query_idx, point_idx, _ = find_entries_within_bounds(
                tile, chunk.start, margin * _NEAR_ZERO_MARGINS
            )
            tile[point_idx - chunk.start, query_idx] = points.measure(
                vectors, query_idx, point_idx
            )
            distances = np.sqrt(tile, out=tile)
            sum_distance += (point_counts[chunk] @ distances).sum()
            min_distance = min(min_distance, distances.min())
            max_distance = max(max_distance, distances.max())
        return {
            "pairs": len(vectors) * int(point_counts.sum()),
            "sum_distance": sum_distance,
            "min_distance": min_distance,
            "max_distance": max_distance,
        }


def _argsort_by_id(block: pa.Table) -> np.ndarray:
    """Return the row indices that sort a block by ascending id. Struct ids are supported."""
    keys = block.select(["sample_id"]).flatten()
    order = pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    return order.to_numpy().astype(np.intp)


def _group_rows_by_value(values: np.ndarray) -> dict[np.number, np.ndarray]:
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values, np.split(order, starts[1:])))


def _deduplicate_points(points: np.ndarray) -> tuple[PointSet, np.ndarray]:
    """Return the unique points and each input row's index into them."""
    codes = factorize_rows(points)
    _, first_rows = np.unique(codes, return_index=True)
    return PointSet(points[first_rows]), codes
