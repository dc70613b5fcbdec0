"""Voronoi partitioning of the feature space, assigning each vector to its nearest centre."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from trendlearn.kernels.arrays import slices

_MAX_DISTANCES_PER_BATCH = 2**19

# Relative tolerance so that rounding error does not prune a cell on the search boundary.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class VoronoiCells:
    """Voronoi cells defined by ``centers``, which affect an exact search's cost, not its result."""

    centers: np.ndarray

    def __len__(self) -> int:
        return len(self.centers)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each vector."""
        cell_ids = [distances.argmin(axis=1) for _, distances in self._chunks(vectors)]
        return np.concatenate(cell_ids).astype(np.int32)

    def reachable(
        self, vectors: np.ndarray, limits: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each vector with its own cell and every cell that may hold a point within its limit.

        Limits are squared distances. Pruning uses two bounds: a cell's points lie within its radius
        of the centre (NaN for an empty cell), and beyond the bisecting hyperplane between that
        centre and the centre of the vector's own cell.
        """
        pairs = []
        for chunk, distances in self._chunks(vectors):
            search_radii = np.sqrt(np.minimum(limits[chunk], np.finfo(float).max))[
                :, None
            ]
            sq_norms = np.square(vectors[chunk], dtype=float).sum(axis=1, keepdims=True)
            tolerance = _ROUNDING_TOLERANCE * (sq_norms + self._norms.max())
            nearest_cells = distances.argmin(axis=1)
            center_distances = np.sqrt(
                np.maximum(self._squared_distances(self.centers[nearest_cells]), 0)
                + tolerance
            )
            excess = distances - distances.min(axis=1, keepdims=True)
            crosses_plane = excess <= 2 * search_radii * center_distances + tolerance
            intersects_ball = (
                np.sqrt(np.maximum(distances - tolerance, 0)) <= search_radii + radii
            )
            intersects_ball[np.arange(len(nearest_cells)), nearest_cells] = True
            vector_idx, cell_idx = np.nonzero(crosses_plane & intersects_ball)
            pairs.append((vector_idx + chunk.start, cell_idx.astype(np.int32)))
        return tuple(map(np.concatenate, zip(*pairs)))

    @cached_property
    def _norms(self) -> np.ndarray:
        return np.square(self.centers).sum(axis=1)

    def _chunks(self, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for chunk in slices(len(vectors), _MAX_DISTANCES_PER_BATCH // len(self) + 1):
            yield chunk, self._squared_distances(vectors[chunk])

    def _squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        vectors = np.asarray(vectors, float)
        distances = vectors @ (-2 * self.centers.T)
        distances += self._norms
        distances += np.square(vectors).sum(axis=1, keepdims=True)
        return distances
