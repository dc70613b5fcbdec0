"""Preprocessing of text corpora and embeddings for language model training.

Nothing else in the library depends on this package. In addition to NumPy and PyArrow, it requires
``regex`` and ``xxhash`` on the executors.
"""
