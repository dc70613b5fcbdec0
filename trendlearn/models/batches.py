"""Helpers for applying NumPy matrix operations to vector columns in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlearn.kernels.arrays import row_slices, to_lists, to_matrix

_MATRIX_ROW_SCHEMA = "row bigint, values array<double>"


def map_vectors(
    func: Callable[[np.ndarray], pa.Array],
    return_type: str,
    vector_col: Column | str = "features",
) -> Column:
    """Apply ``func`` to ``vector_col`` as an Arrow UDF, passing it matrices of bounded size."""

    def map_batch(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch)
        return pa.concat_arrays([func(matrix[chunk]) for chunk in row_slices(matrix)])

    return F.arrow_udf(map_batch, return_type)(vector_col)


def sum_matrices(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices of a fixed ``shape`` that ``batch_func`` returns for each batch of ``df``.

    Each task computes a partial sum. The partial sums are then shuffled by matrix row and merged,
    so the driver collects a single matrix regardless of the number of tasks.
    """

    def to_record_batches(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        if len(nonzero_rows):
            yield pa.record_batch(
                {"row": nonzero_rows, "values": to_lists(total[nonzero_rows])}
            )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_record_batches(sum(map(batch_func, batches), np.zeros(shape)))

    def merge_sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            for row, values in zip(batch["row"].to_numpy(), to_matrix(batch["values"])):
                total[row] += values
        return total

    sums_df = (
        df.mapInArrow(sum_partition, _MATRIX_ROW_SCHEMA)
        .repartition("row")
        .mapInArrow(
            lambda batches: to_record_batches(merge_sums(batches)), _MATRIX_ROW_SCHEMA
        )
    )
    return merge_sums(sums_df.toArrow().to_batches())
