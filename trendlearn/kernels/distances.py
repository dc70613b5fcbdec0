"""Exact Euclidean nearest-neighbour search within one block of points.

Matrix multiplication computes a tile of squared distances quickly, but with rounding error. These
estimates are used to prune pairs, allowing a margin for that error. Exact distances are computed
for the few remaining candidates, so the result matches a brute-force search.

High-dimensional vectors are prefiltered using low-dimensional projections, whose distances are
lower bounds on the true distances.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from trendlearn.kernels.arrays import index_within_run, row_slices, slices

# Tile dimensions, chosen so that a tile fits in the CPU cache.
TILE_POINTS = 2048
TILE_QUERIES = 256

_MAX_RUN_LENGTH = 32
_MAX_VALUES_PER_BATCH = 2**18

_PROJECTION_DIMENSIONS = 64
_PROJECTION_FIT_POINTS = 1024
# Above this fraction of pairs, exact distances cost more than full-dimensional estimates for all.
_PROJECTION_MAX_SHARE = 1 / 64


class Matches(NamedTuple):
    """Query-point pairs, stored as parallel arrays of row indices and squared distances."""

    query: np.ndarray
    point: np.ndarray
    squared: np.ndarray

    @staticmethod
    def concat(parts: list["Matches"]) -> "Matches":
        empty = Matches(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
        return Matches(*map(np.concatenate, zip(empty, *parts)))

    def select(self, rows: np.ndarray) -> "Matches":
        return Matches(*(column[rows] for column in self))

    def closest(self, k: int) -> "Matches":
        """Return the ``k`` closest matches per query, sorted by query, distance and point."""
        order = np.lexsort((self.point, self.squared, self.query))
        return self.select(order[index_within_run(self.query[order]) < k])


class PointSet:
    """A set of reference points for repeated distance queries."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self._origin = points.sum(axis=0) / max(len(points), 1)
        self._factors: dict[type, np.ndarray] = {}

    def measure(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        """Compute exact squared distances for the given pairs; equal pairs get equal results."""
        sq_distances = np.empty(len(query_idx))
        for chunk in slices(
            len(query_idx), max(1, _MAX_VALUES_PER_BATCH // queries.shape[1])
        ):
            difference = np.subtract(
                queries[query_idx[chunk]], self.points[point_idx[chunk]], dtype=float
            )
            sq_distances[chunk] = np.square(difference, out=difference).sum(axis=1)
        return sq_distances

    def estimate(
        self, queries: np.ndarray, dtype: type = np.float64
    ) -> tuple[np.ndarray, Iterator[tuple[slice, np.ndarray]]]:
        """Return per-query error margins and estimated squared distance tiles (points x queries)."""
        if dtype not in self._factors:
            self._factors[dtype] = self._lift(self.points, dtype)
        point_factors = self._factors[dtype]
        # The dot product of (p, |p|^2, 1) and (-2q, 1, |q|^2) is the squared distance from p to q.
        augmented = self._lift(queries, dtype)
        query_factors = np.vstack(
            [-2 * augmented[:, :-2].T, augmented[:, -1], augmented[:, -2]]
        )
        distance_bound = np.sqrt(augmented[:, -2], dtype=float) + np.sqrt(
            point_factors[:, -2].max()
        )
        margin = (point_factors.shape[1] + 4) * np.finfo(dtype).eps * distance_bound**2
        return margin, (
            (chunk, point_factors[chunk] @ query_factors)
            for chunk in slices(len(point_factors), TILE_POINTS)
        )

    def nearest(self, queries: np.ndarray, k: int, limits: np.ndarray) -> Matches:
        """Find each query's ``k`` nearest points within its squared distance limit."""
        matches = []
        for chunk in slices(len(queries), TILE_QUERIES):
            chunk_queries = queries[chunk]
            chunk_limits = limits[chunk]
            top_k = Matches.concat([])
            for query_idx, point_idx, _ in self._candidates(
                chunk_queries, k, chunk_limits
            ):
                sq_distances = self.measure(chunk_queries, query_idx, point_idx)
                valid_matches = Matches(
                    query_idx + chunk.start, point_idx, sq_distances
                ).select(sq_distances <= chunk_limits[query_idx])
                top_k = Matches.concat([top_k, valid_matches]).closest(k)
            matches.append(top_k)
        return Matches.concat(matches)

    def _lift(self, vectors: np.ndarray, dtype: type) -> np.ndarray:
        """Centre the vectors to reduce rounding error, then append their squared norm and 1."""
        augmented = np.ones((len(vectors), vectors.shape[1] + 2), dtype)
        centred = np.subtract(vectors, self._origin, out=augmented[:, :-2])
        augmented[:, -2] = np.einsum("ij,ij->i", centred, centred)
        return augmented

    @cached_property
    def _directions(self) -> np.ndarray:
        """An orthonormal basis of high-variance directions. The choice affects only performance."""
        sample = (
            self.points[:: len(self.points) // _PROJECTION_FIT_POINTS] - self._origin
        )
        basis = sample[:_PROJECTION_DIMENSIONS].T
        for _ in range(2):
            basis, _ = np.linalg.qr(sample.T @ (sample @ basis))
        return basis

    @cached_property
    def _outlines(self) -> tuple["PointSet", float]:
        """The projected points and their maximum norm."""
        projections = self._outline(self.points)
        return PointSet(projections), np.sqrt(np.vecdot(projections, projections).max())

    def _outline(self, vectors: np.ndarray) -> np.ndarray:
        """Project each vector onto the basis and append the norm of its residual."""
        projections = np.empty((len(vectors), _PROJECTION_DIMENSIONS + 1))
        for chunk in row_slices(vectors):
            centred = vectors[chunk] - self._origin
            coords = centred @ self._directions
            sq_residuals = np.vecdot(centred, centred) - np.vecdot(coords, coords)
            projections[chunk, :-1], projections[chunk, -1] = coords, np.sqrt(
                np.maximum(sq_residuals, 0)
            )
        return projections

    def _outline_candidates(
        self, queries: np.ndarray, limits: np.ndarray
    ) -> Matches | None:
        """Prefilter pairs by projected distance, or return None if that would save no work."""
        num_points, width = self.points.shape
        if (
            width < 4 * _PROJECTION_DIMENSIONS
            or num_points < _PROJECTION_FIT_POINTS
            or np.isinf(limits).any()
        ):
            return None
        (projected_points, max_norm), projected_queries = self._outlines, self._outline(
            queries
        )
        margin, tiles = projected_points.estimate(projected_queries, np.float32)
        # The residual norm is the square root of a difference, so it has half the usual precision.
        distance_bound = np.linalg.norm(projected_queries, axis=1) + max_norm
        bounds = (
            limits
            + margin
            + 8 * np.sqrt(width * np.finfo(float).eps) * distance_bound**2
        )
        candidate_budget = _PROJECTION_MAX_SHARE * num_points * len(queries)
        matches = []
        for chunk, tile in tiles:
            matches.append(find_entries_within_bounds(tile, chunk.start, bounds))
            candidate_budget -= len(matches[-1].query)
            if candidate_budget < 0:
                return None
        return Matches.concat(matches)

    def _candidates(
        self, queries: np.ndarray, k: int, limits: np.ndarray
    ) -> Iterator[Matches]:
        """Yield candidate pairs in a single batch if there are few, otherwise one tile at a time.

        Estimates cannot prune equidistant points, and a whole block may be tied for one query.
        """
        candidates = self._outline_candidates(queries, limits)
        if candidates is None:
            candidates = self._few_candidates(queries, k, limits)
        if candidates is None:
            yield from (
                matches
                for matches, _ in self._tile_candidates(queries, k, limits, np.float64)
            )
        else:
            yield candidates

    def _few_candidates(
        self, queries: np.ndarray, k: int, limits: np.ndarray
    ) -> Matches | None:
        """Prune to a small candidate set per query using float32 estimates.

        Return None if too many points are indistinguishable in single precision.
        """
        candidate_budget = _MAX_RUN_LENGTH * k * len(queries)
        matches = []
        for tile_matches, bounds in self._tile_candidates(
            queries, k, limits, np.float32
        ):
            matches.append(tile_matches)
            candidate_budget -= len(tile_matches.query)
            if candidate_budget < 0:
                return None
        candidates = Matches.concat(matches)
        return candidates.select(candidates.squared <= bounds[candidates.query])

    def _tile_candidates(
        self, queries: np.ndarray, k: int, limits: np.ndarray, dtype: type
    ) -> Iterator[tuple[Matches, np.ndarray]]:
        """Yield each tile's candidate pairs and the running distance bounds used to select them."""
        margin, tiles = self.estimate(queries, dtype)
        run_length = min(
            max(1, min(len(self.points), TILE_POINTS) // (8 * k)), _MAX_RUN_LENGTH
        )
        top_k_minima = np.full((k, len(queries)), np.inf, dtype)
        for chunk, tile in tiles:
            # The minima of k runs come from k distinct points, so they give an upper bound on the
            # k-th smallest distance.
            minima = _run_minima(tile, run_length)
            top_k_minima = np.partition(
                np.vstack([top_k_minima, minima]), k - 1, axis=0
            )[:k]
            bounds = np.minimum(top_k_minima[-1] + margin, limits) + margin
            yield find_entries_within_bounds(
                tile, chunk.start, bounds, run_length, minima
            ), bounds


def find_entries_within_bounds(
    tile: np.ndarray,
    point_offset: int,
    bounds: np.ndarray,
    run_length: int = _MAX_RUN_LENGTH,
    minima: np.ndarray | None = None,
) -> Matches:
    """Find tile entries within their query's bound, skipping runs whose minimum exceeds it."""
    minima = _run_minima(tile, run_length) if minima is None else minima
    run_idx, query_idx = np.nonzero(minima <= bounds)
    point_idx = (run_idx[:, None] * run_length + np.arange(run_length)).ravel()
    query_idx = np.repeat(query_idx, run_length)
    sq_distances = tile.take(point_idx * tile.shape[1] + query_idx, mode="clip")
    in_bounds = (sq_distances <= bounds[query_idx]) & (point_idx < len(tile))
    return Matches(query_idx, point_idx + point_offset, sq_distances).select(in_bounds)


def _run_minima(tile: np.ndarray, run_length: int) -> np.ndarray:
    """Return the per-query minimum over each run of ``run_length`` consecutive points."""
    aligned_length = len(tile) // run_length * run_length
    minima = tile[:aligned_length].reshape(-1, run_length, tile.shape[1]).min(axis=1)
    return (
        minima
        if aligned_length == len(tile)
        else np.vstack([minima, tile[aligned_length:].min(axis=0)])
    )
