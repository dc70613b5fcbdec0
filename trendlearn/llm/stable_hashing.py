"""LSH with 2-stable projections (Datar et al., 2004) and multi-probe search (Lv et al., 2007)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# A unit vector's projection has standard deviation 1. At this slot width, two orthogonal unit
# vectors collide with the probability below.
SLOT_WIDTH = 3.0
UNRELATED_COLLISION_PROBABILITY = 0.63


@dataclass(frozen=True)
class HashTables:
    """Per-table hash functions ``floor((a . v + b) / width)``. A bucket is one slot per function.

    A bucket id is a random linear combination of its slots, so moving to an adjacent slot adds
    or subtracts that function's multiplier.
    """

    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def random(
        cls, tables: int, num_functions: int, dimension: int, seed: int = 0
    ) -> Self:
        """Sample Gaussian directions and uniform offsets."""
        rng = np.random.default_rng(seed)
        shape = (tables, num_functions)
        return cls(
            rng.normal(size=(dimension, *shape)) / SLOT_WIDTH,
            rng.random(shape),
            rng.integers(2**63, size=shape),
        )

    def probes(self, unit_vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return up to ``num_probes`` buckets per vector and table, most likely first.

        The first is the vector's home bucket; the others cross one or more slot boundaries. A
        probe's cost is the sum of squared distances to those boundaries, and higher cost makes a
        neighbour less likely. Pruning by cost after each function gives the exact best probes.
        """
        projections = np.tensordot(unit_vectors, self.directions, 1) + self.offsets
        slots = np.floor(projections)
        home = (slots.astype(np.int64) * self.multipliers).sum(axis=2) + np.arange(
            len(self.offsets)
        )
        buckets = home[..., None]
        costs = np.zeros((*home.shape, 1))
        if num_probes == 1:
            return buckets
        for fraction, multiplier in zip(
            np.moveaxis(projections - slots, 2, 0), self.multipliers.T
        ):
            fraction = fraction[..., None]
            step = multiplier[:, None]
            buckets = np.concatenate([buckets, buckets - step, buckets + step], axis=2)
            costs = np.concatenate(
                [costs, costs + fraction**2, costs + (1 - fraction) ** 2], axis=2
            )
            best_indices = np.argsort(costs, kind="stable")[..., :num_probes]
            buckets = np.take_along_axis(buckets, best_indices, axis=2)
            costs = np.take_along_axis(costs, best_indices, axis=2)
        return buckets
