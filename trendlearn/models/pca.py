"""Principal component analysis (PCA) of the ``features`` column.

The Gram matrix is accumulated in a single pass, and only that features-by-features matrix is
collected and decomposed. ``pyspark.ml.feature.PCA`` needs several passes with a rank-one update per
row, and does not produce deterministic component signs.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.digits import MAX_PIXEL, NUM_PIXELS
from trendlearn.kernels.arrays import slices, to_lists, to_matrix
from trendlearn.models.batches import map_vectors, sum_matrices
from trendlearn.models.storage import Storable
from trendlearn.session import small_batches

# Output values below these thresholds are rounding noise and are reported as 0.
NEGLIGIBLE_LOADING = 1e-9
NEGLIGIBLE_VARIANCE = 1e-3

# Number of sketch columns per component, and the maximum estimated fraction of explained variance
# that a sketch may lose relative to the exact fit.
SKETCH_OVERSAMPLING = 4
SKETCH_MAX_LOSS = 0.008

_SINGLE_PRECISION_NOISE = 1e-6


@dataclass(frozen=True, eq=False)
class Components(Storable):
    """Fitted PCA model with one unit vector per ``loadings`` column, by descending variance.

    The largest-magnitude loading of each component is positive, which makes the fit deterministic.
    """

    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float
    mean: np.ndarray
    count: int

    @property
    def dimension(self) -> int:
        return self.loadings.shape[1]

    @property
    def is_defined(self) -> bool:
        """Whether the fit had at least two examples; with fewer, the components are arbitrary."""
        return self.count >= 2

    def leading(self, dimension: int) -> "Components":
        """Return a model truncated to the first ``dimension`` components."""
        _check_dimension(dimension, self.dimension)
        return replace(
            self,
            loadings=self.loadings[:, :dimension],
            variances=self.variances[:dimension],
        )

    def project(self, examples: DataFrame, clamp: bool = False) -> DataFrame:
        """Replace ``features`` with their projection, without centring or scaling.

        Identical images get bitwise identical coordinates, regardless of batch or machine. If
        ``clamp`` is set, negative coordinates are clipped to 0.
        """
        coarse, fine = _split_for_exact_sum(self.loadings)

        def project_batch(features: np.ndarray) -> pa.Array:
            features = features.astype(float)
            projected = features @ coarse + features @ fine
            return to_lists(np.maximum(projected, 0.0) if clamp else projected)

        return examples.withColumn(
            "features", map_vectors(project_batch, "array<double>")
        )

    def reconstruction_errors(
        self, examples: DataFrame, dimensions: Sequence[int]
    ) -> DataFrame:
        """Compute each example's L2 reconstruction error for each component count ``d``."""
        mean = self.mean
        basis = self.leading(max(dimensions)).loadings

        def compute_errors(features: np.ndarray) -> pa.Array:
            residual = features - mean
            coordinates = residual @ basis
            residual -= coordinates @ basis.T
            dropped = [np.square(coordinates[:, d:]).sum(axis=1) for d in dimensions]
            return to_lists(
                np.sqrt(
                    np.column_stack(dropped) + np.vecdot(residual, residual)[:, None]
                )
            )

        errors_by_dimension = F.map_from_arrays(F.lit(list(dimensions)), "features")
        return (
            examples.withColumn(
                "features", map_vectors(compute_errors, "array<double>")
            )
            .select("*", F.explode(errors_by_dimension).alias("d", "error"))
            .drop("features")
        )

    def loading_table(self, spark: SparkSession) -> DataFrame:
        """Return each component's loadings and explained variance ratio."""
        component, pixel = np.indices(self.loadings.T.shape, np.int32).reshape(2, -1)
        loading = self.loadings[pixel, component]
        columns = {
            "component": component + 1,
            "pixel": pixel,
            "loading": np.where(np.abs(loading) < NEGLIGIBLE_LOADING, 0.0, loading),
            "explained_variance": self._shares(self.variances[component]),
        }
        return self._table(spark, columns)

    def spectrum_table(self, spark: SparkSession) -> DataFrame:
        """Return each eigenvalue with its individual and cumulative explained variance ratios."""
        variances = np.where(self.variances < NEGLIGIBLE_VARIANCE, 0.0, self.variances)
        columns = {
            "component": np.arange(1, self.dimension + 1, dtype=np.int32),
            "eigenvalue": variances,
            "share": self._shares(variances),
            "cumulative_share": self._shares(variances.cumsum()),
        }
        return self._table(spark, columns)

    def _shares(self, variances: np.ndarray) -> pa.Array:
        if self.total_variance == 0:
            return pa.nulls(len(variances), pa.float64())
        return pa.array(variances / self.total_variance)

    def _table(self, spark: SparkSession, columns: dict) -> DataFrame:
        return spark.createDataFrame(pa.table(columns)).filter(F.lit(self.is_defined))


def fit_components(
    examples: DataFrame, dimension: int, width: int = NUM_PIXELS
) -> Components:
    """Fit exact PCA from the sample covariance of feature vectors of length ``width``.

    Sums of pixel products are exact in doubles for up to 10**11 images, so the result does not
    depend on how the examples are ordered or partitioned.
    """
    _check_dimension(dimension, width)

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = _append_ones_column(to_matrix(batch["features"]))
        return augmented.T @ augmented

    with small_batches(examples.sparkSession):
        sums = sum_matrices(
            examples.select("features"), compute_moments, (width + 1, width + 1)
        )
    count, mean, covariance = _covariance(sums)
    variances, eigenvectors = np.linalg.eigh(covariance)
    return Components(
        loadings=_fix_signs(eigenvectors[:, ::-1][:, :dimension]),
        variances=np.maximum(variances[::-1][:dimension], 0.0),
        total_variance=float(np.trace(covariance)),
        mean=mean,
        count=count,
    )


def sketch_components(
    examples: DataFrame, dimension: int, width: int = NUM_PIXELS
) -> Components:
    """Fit a cheaper approximation of :func:`fit_components` that explains nearly as much variance.

    The features are summed into a few sketch columns with random signs, and only their products
    with those columns are accumulated, in single precision. The components are the eigenvectors of
    the resulting Nyström approximation (Tropp, Yurtsever, Udell and Cevher, 2017).

    Variance outside the sketch acts as noise that affects weaker components more. If the leading
    components do not exceed that noise level, as with purely random data, no sketch can recover
    them. In that case, log a warning and fall back to the exact fit.
    """
    _check_dimension(dimension, width)
    sketch_size = min(width, SKETCH_OVERSAMPLING * dimension)
    rng = np.random.default_rng(0)
    permutation = rng.permutation(width)
    signs = rng.choice([-1, 1], width).astype(np.float32)

    def apply_sketch(features: np.ndarray) -> np.ndarray:
        projected = np.zeros((len(features), sketch_size), features.dtype)
        for chunk in slices(width, sketch_size):
            indices = permutation[chunk]
            projected[:, : len(indices)] += (
                features.take(indices, axis=1) * signs[indices]
            )
        return projected

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = _append_ones_column(to_matrix(batch["features"]), np.float32)
        sum_squares = np.einsum("ij,ij->j", augmented, augmented)
        return np.vstack(
            [
                sum_squares,
                _append_ones_column(apply_sketch(augmented), np.float32).T @ augmented,
            ]
        )

    sums = sum_matrices(
        examples.select("features"), compute_moments, (sketch_size + 2, width + 1)
    )
    count, mean, sketch = _covariance(sums[1:].T)
    sum_squares = sums[0, :-1].sum()
    total_variance = float((sum_squares - count * mean @ mean) / max(count - 1, 1))
    tolerance = _SINGLE_PRECISION_NOISE * sum_squares / max(count, 1)
    eigenvalues, basis = np.linalg.eigh(apply_sketch(sketch.T))
    factor = (
        sketch @ basis / np.sqrt(np.where(eigenvalues > tolerance, eigenvalues, np.inf))
    )
    eigenvectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    variances = singular_values**2
    noise = max(total_variance - variances.sum(), width * tolerance) / sketch_size
    top_variances = variances[:dimension]
    estimated_loss = (
        np.sum(noise**2 / np.maximum(top_variances, noise)) if noise else 0.0
    )
    if count > 1 and estimated_loss > SKETCH_MAX_LOSS * top_variances.sum():
        logging.getLogger(__name__).warning(
            "The sketch is too blurred; fitting exactly instead"
        )
        return fit_components(examples, dimension, width)
    model = Components(_fix_signs(eigenvectors), variances, total_variance, mean, count)
    return model.leading(dimension)


def _check_dimension(dimension: int, max_dimension: int) -> None:
    if not 1 <= dimension <= max_dimension:
        raise ValueError(
            f"dimension must be between 1 and {max_dimension}, not {dimension}"
        )


def _append_ones_column(matrix: np.ndarray, dtype: type = np.float64) -> np.ndarray:
    """Append a column of ones so the Gram matrix also contains the column sums and row count."""
    augmented = np.empty((len(matrix), matrix.shape[1] + 1), dtype)
    augmented[:, :-1], augmented[:, -1] = matrix, 1.0
    return augmented


def _covariance(products: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, left operand's mean and covariance from products of augmented vectors."""
    count = int(products[-1, -1])
    mean = products[:-1, -1] / max(count, 1)
    scatter = products[:-1, :-1] - np.outer(mean, products[-1, :-1])
    return count, mean, scatter / max(count - 1, 1)


def _fix_signs(loadings: np.ndarray) -> np.ndarray:
    """Make each column's largest-magnitude loading positive, using the first in a near tie."""
    magnitudes = np.abs(loadings)
    max_indices = (magnitudes >= magnitudes.max(axis=0) * (1 - 1e-12)).argmax(axis=0)
    return loadings * np.sign(loadings[max_indices, np.arange(loadings.shape[1])])


def _split_for_exact_sum(loadings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split loadings into two parts whose dot products with pixels have no rounding error.

    The summation order of a matrix product depends on the batch and the processor, which would
    break ties between identical images. Each part is quantised so that every partial sum fits in
    the 53-bit significand of a double; together they retain the loadings' full precision.
    """

    def quantize(values: np.ndarray) -> np.ndarray:
        _, exponent = np.frexp(MAX_PIXEL * np.abs(values).sum(axis=0).max())
        step = 2.0 ** (int(exponent) - 52)
        return np.rint(values / step) * step

    coarse = quantize(loadings)
    return coarse, quantize(loadings - coarse)
