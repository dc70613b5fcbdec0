"""Principal component analysis, nearest-neighbour search and classifiers."""
