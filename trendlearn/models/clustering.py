"""Distributed k-means over the full dataset, used to partition it into Voronoi cells."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn.kernels.arrays import unpack_vectors
from trendlearn.kernels.cells import VoronoiCells
from trendlearn.models.batches import sum_matrices


def fit_kmeans(
    df: DataFrame, max_cells: int, width: int, num_iterations: int = 4
) -> VoronoiCells:
    """Fit up to ``max_cells`` cells. Each iteration is one pass that collects only per-cell totals.

    Centroids are initialized from the examples with the lowest ``sample_id`` hashes.
    """
    if max_cells == 1:
        return VoronoiCells(np.zeros((1, width)))
    seeds = df.orderBy(F.xxhash64("sample_id")).limit(max_cells).toArrow()
    cells = VoronoiCells(
        np.unique(unpack_vectors(seeds["features"], width), axis=0).astype(float)
    )
    for _ in range(num_iterations):
        cells = _update_centroids(cells, df.select("features"))
    return cells


def _update_centroids(cells: VoronoiCells, df: DataFrame) -> VoronoiCells:
    """Recompute each centroid as the mean of its assigned examples, dropping empty cells."""
    width = cells.centers.shape[1]
    shape = len(cells), width + 1

    def compute_cell_totals(batch: pa.RecordBatch) -> np.ndarray:
        vectors = unpack_vectors(batch["features"], width)
        cell_ids = cells.home(vectors)
        totals = np.zeros(shape)
        for cell_id in np.unique(cell_ids):
            members = vectors[cell_ids == cell_id]
            totals[cell_id] = np.append(members.sum(axis=0, dtype=float), len(members))
        return totals

    cell_totals = sum_matrices(df, compute_cell_totals, shape)
    nonempty_totals = cell_totals[cell_totals[:, -1] > 0]
    return VoronoiCells(nonempty_totals[:, :-1] / nonempty_totals[:, -1:])
