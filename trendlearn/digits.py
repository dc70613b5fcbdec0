"""Digit dataset constants and default classifier hyperparameters."""

NUM_PIXELS = 784
MAX_PIXEL = 255
NUM_CLASSES = 10

NUM_NEIGHBORS = 5
KNN_DIMENSION = 50
LOGISTIC_DIMENSION = 128
LOGISTIC_ITERATIONS = 100
SMOOTHING = 1.0

# Parameter grid for sweeps over the PCA dimension and the number of neighbours.
SWEEP_DIMENSIONS = (8, 16, 50)
SWEEP_KS = (1, 3, 5)

# Standard train and test set sizes, for comparison with published results.
EXAMPLE_LIMITS = {"train": 60_000, "test": 10_000}
