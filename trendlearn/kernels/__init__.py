"""Dense numerical kernels for Arrow batches. Spark partitions the work and merges the results."""
