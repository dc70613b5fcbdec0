"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui et al., 2009)."""

import random
from dataclasses import dataclass
from typing import Self

import numpy as np

_KEYS_PER_BUCKET = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``size`` known 64-bit keys onto ``range(size)`` without collisions.

    Keys are grouped into small buckets. Each bucket has a hash multiplier and a displacement that
    map its keys to free slots. Unknown keys also map to a slot, so callers must verify the match.
    """

    factors: np.ndarray
    shifts: np.ndarray
    size: int

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build from distinct keys, placing the largest buckets first while most slots are free."""
        size = len(keys)
        if not size or len(np.unique(keys)) < size:
            raise ValueError(
                "A perfect hash needs one key or more, and all must differ"
            )
        buckets = [[] for _ in range(size // _KEYS_PER_BUCKET + 1)]
        for key in keys.tolist():
            buckets[(key >> 32) % len(buckets)].append(key)

        factors, shifts = np.zeros((2, len(buckets)), np.uint64)
        rng = random.Random(0)
        occupied = set()
        next_free_slot = 0
        for bucket_index, bucket in sorted(
            enumerate(buckets), key=lambda item: -len(item[1])
        ):
            while next_free_slot in occupied:
                next_free_slot += 1
            while bucket:
                factor = rng.getrandbits(64) | 1
                hashes = [key * factor % 2**64 >> 32 for key in bucket]
                shift = (next_free_slot - hashes[0]) % size
                slots = {(key_hash + shift) % size for key_hash in hashes}
                if len(slots) == len(bucket) and occupied.isdisjoint(slots):
                    factors[bucket_index], shifts[bucket_index] = factor, shift
                    occupied |= slots
                    break
        return cls(factors, shifts, size)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot index for each key."""
        buckets = (keys >> 32) % len(self.factors)
        return ((keys * self.factors[buckets] >> 32) + self.shifts[buckets]) % self.size
