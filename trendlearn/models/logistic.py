"""Multinomial logistic regression with no intercept or regularization, using Spark's L-BFGS."""

import math
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.digits import NUM_CLASSES, LOGISTIC_ITERATIONS, NUM_PIXELS
from trendlearn.models.linear import LinearClassifier
from trendlearn.models.newton import newton_steps
from trendlearn.models.pca import Components
from trendlearn.operators.distribution import spread
from trendlearn.workspace import checkpoint

TOLERANCE = 1e-6

# Every iteration is a Spark job. A task with fewer feature values than this costs more to schedule
# than to run, so small partitions are coalesced.
_VALUES_PER_TASK = 1_500_000
_MIN_TASKS = 4

# A Newton step solves for all weights at once; above this many, the Hessian exceeds 128 MB.
MAX_NEWTON_WEIGHTS = 4096

# Directions with a second moment below this are treated as floating-point noise.
_NOISE_THRESHOLD = 1e-6


@dataclass(frozen=True)
class LogisticFit:
    """A classifier with its mean training loss before the first iteration and after each one."""

    classifier: LinearClassifier
    losses: list[float]


@dataclass(frozen=True)
class ReducedLogisticModel:
    """PCA components and a classifier trained on the projected features."""

    components: Components
    classifier: LinearClassifier

    def on_pixels(self) -> LinearClassifier:
        """Return the equivalent classifier for raw pixels."""
        return self.classifier.after(self.components)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the components and the classifier under ``path``."""
        self.components.save(spark, f"{path}/components")
        self.classifier.save(spark, f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReducedLogisticModel":
        """Load a model written by :meth:`save`."""
        return cls(
            Components.load(spark, f"{path}/components"),
            LinearClassifier.load(spark, f"{path}/classifier"),
        )


def fit_logistic(
    df: DataFrame, width: int = NUM_PIXELS, max_iter: int = LOGISTIC_ITERATIONS
) -> LogisticFit:
    """Fit weights for all classes, including those absent from ``df``.

    The solver keeps its own packed copy of the data and rereads the input if a partition is lost,
    so ``df`` should be read directly from storage and does not need caching.
    """
    # Spark rejects empty input and ignores constant features. One all-zero dummy row fixes both.
    # Without an intercept its gradient is zero, so it does not affect the optimum.
    dummy_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0), F.array_repeat(F.lit(0), width)
    )
    num_rows = max(df.count(), 1)
    num_tasks = max(num_rows * width // _VALUES_PER_TASK, _MIN_TASKS)
    train_df = spread(df.select("label", "features").union(dummy_df)).coalesce(
        num_tasks
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": NUM_CLASSES}}
    vectors_df = train_df.select(
        F.col("label").cast("double").alias("label", metadata=label_metadata),
        array_to_vector("features").alias("features"),
    )
    model = LogisticRegression(
        family="multinomial",
        fitIntercept=False,
        regParam=0.0,
        maxIter=max_iter,
        tol=TOLERANCE,
    ).fit(vectors_df)

    # Remove the dummy row's constant loss from the mean losses that Spark reports.
    dummy_loss = math.log(NUM_CLASSES)
    history = model.summary.objectiveHistory
    losses = [max(0.0, loss + (loss - dummy_loss) / num_rows) for loss in history]
    weights = np.ascontiguousarray(model.coefficientMatrix.toArray())
    return LogisticFit(
        LinearClassifier(np.arange(NUM_CLASSES), weights, np.zeros(NUM_CLASSES)), losses
    )


def fit_reduced_logistic(
    df: DataFrame, components: Components, max_iter: int = LOGISTIC_ITERATIONS
) -> LogisticFit:
    """Fit weights on the projection of ``df``, using ``components`` fitted to the same data.

    The projected features are not centered, which worsens conditioning and slows the solver.
    Training uses whitened features, an equivalent parameterization, then maps the weights back.

    Half of the iterations go to L-BFGS and the rest are reserved for Newton steps. If there are
    too many weights for Newton's method, all iterations go to L-BFGS.
    """
    whitening = _whitening_matrix(components)
    whitened_df = replace(components, loadings=components.loadings @ whitening).project(
        df
    )
    train_df = checkpoint(whitened_df.select("label", "features"))
    newton_iters = (
        max_iter // 2 if NUM_CLASSES * components.dimension <= MAX_NEWTON_WEIGHTS else 0
    )
    lbfgs_fit = fit_logistic(train_df, components.dimension, max_iter - newton_iters)

    weights = lbfgs_fit.classifier.weights
    losses = list(lbfgs_fit.losses)
    for weights, loss in islice(
        newton_steps(train_df, max(components.count, 1), weights), newton_iters
    ):
        losses.append(loss)
    return LogisticFit(
        replace(lbfgs_fit.classifier, weights=weights @ whitening), losses
    )


def _whitening_matrix(components: Components) -> np.ndarray:
    """Return the inverse square root of the projected features' second-moment matrix.

    With fewer distinct examples than components, some directions contain only floating-point noise.
    These are zeroed rather than amplified, so the solver does not fit the noise.
    """
    mean = components.mean @ components.loadings
    eigvals, eigvecs = np.linalg.eigh(
        np.diag(components.variances) + np.outer(mean, mean)
    )
    return (
        eigvecs
        / np.sqrt(np.where(eigvals > _NOISE_THRESHOLD, eigvals, np.inf))
        @ eigvecs.T
    )
