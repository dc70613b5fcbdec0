"""Newton's method for multinomial logistic regression, with two passes over the data per step.

When classes are nearly separable, the optimal weights are very large and first-order solvers
converge slowly. Newton's method converges in a few steps and also estimates how much the loss can
still decrease. The driver collects one features-by-features Hessian block per pair of classes.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlearn.kernels.arrays import to_matrix
from trendlearn.models.batches import sum_matrices

# Stop once the mean loss is estimated to be within this tolerance of its minimum.
LOSS_TOLERANCE = 0.01

_STEP_SIZES = 2.0 ** np.arange(2, -12, -1)
_DAMPING = 1e-8
# Examples whose probability product for a class pair is below this add negligible curvature.
_MIN_UNCERTAINTY = 1e-7


def newton_steps(
    df: DataFrame, num_rows: int, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield the improved weights and their mean loss over ``num_rows`` examples after each step."""
    while True:
        gradient, hessian = (
            total / num_rows for total in _gradient_and_hessian(df, weights)
        )
        direction = np.linalg.solve(hessian + _DAMPING * np.eye(len(hessian)), gradient)
        if gradient @ direction < LOSS_TOLERANCE:
            return
        candidates = [
            weights - step * direction.reshape(weights.shape)
            for step in (0, *_STEP_SIZES)
        ]
        losses = _compute_losses(df, np.stack(candidates)) / num_rows
        if not (best_idx := losses.argmin()):
            return
        weights = candidates[best_idx]
        yield weights, float(losses[best_idx])


def _gradient_and_hessian(
    df: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    num_classes, width = weights.shape
    class_pairs = list(combinations(range(num_classes), 2))
    triu_idx = np.triu_indices(width)
    shape = len(class_pairs) + 1, max(len(triu_idx[0]), weights.size)

    def sum_batch_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["features"])
        total = np.zeros(shape)
        probs = np.exp(_log_softmax(features @ weights.T))
        for row, (a, b) in zip(total, class_pairs):
            uncertainty = probs[:, a] * probs[:, b]
            scaled = features[uncertainty > _MIN_UNCERTAINTY] * np.sqrt(
                uncertainty[uncertainty > _MIN_UNCERTAINTY, None]
            )
            row[: len(triu_idx[0])] = (scaled.T @ scaled)[triu_idx]
        residuals = probs - np.eye(num_classes)[batch["label"].to_numpy()]
        total[-1, : weights.size] = (residuals.T @ features).ravel()
        return total

    total = sum_matrices(df, sum_batch_derivatives, shape)
    hessian = np.zeros((num_classes, width, num_classes, width))
    block = np.zeros((width, width))
    for row, (a, b) in zip(total, class_pairs):
        block[triu_idx] = block.T[triu_idx] = row[: len(triu_idx[0])]
        hessian[[a, b], :, [a, b]] += block
        hessian[[a, b], :, [b, a]] -= block
    return total[-1, : weights.size], hessian.reshape(weights.size, weights.size)


def _compute_losses(df: DataFrame, candidates: np.ndarray) -> np.ndarray:
    def sum_batch_losses(batch: pa.RecordBatch) -> np.ndarray:
        log_probs = _log_softmax(
            to_matrix(batch["features"]) @ candidates.transpose(0, 2, 1)
        )
        return -log_probs[:, np.arange(len(batch)), batch["label"].to_numpy()].sum(
            axis=1
        )[None]

    return sum_matrices(df, sum_batch_losses, (1, len(candidates)))[0]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=-1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))
