"""Fuzzy hashing with the perfect binary Golay code.

The 4,096 codewords partition all 23-bit words into Hamming balls of radius 3. Decoding maps a word
to the index of its ball. A word one bit away lies in the same ball or, if both are on a boundary,
in one of five known others. Two words within Hamming distance 1 therefore always share an index.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23

_CHECK_BITS = 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def bit_patterns(bits: int, max_ones: int) -> list[int]:
    """List all ``bits``-bit integers with at most ``max_ones`` set bits, fewest set bits first."""
    return [
        sum(1 << position for position in positions)
        for num_ones in range(max_ones + 1)
        for positions in combinations(range(bits), num_ones)
    ]


class ListDecoder:
    """Finds all codewords within Hamming distance 4: one inside a ball, six on its boundary."""

    def __init__(self):
        errors = np.array(bit_patterns(WORD_BITS, 4))
        syndromes = _syndromes(errors)
        self.errors = errors[np.argsort(syndromes, kind="stable")]
        self.counts = np.bincount(syndromes)
        self.starts = np.cumsum(self.counts) - self.counts

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input row, codeword index and is-nearest flag for each matching codeword."""
        syndromes = _syndromes(words)
        counts = self.counts[syndromes]
        rows = np.repeat(np.arange(len(words)), counts)
        offsets = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
        codewords = words[rows] ^ self.errors[self.starts[syndromes[rows]] + offsets]
        return rows, codewords >> _CHECK_BITS, offsets == 0


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial."""
    for shift in reversed(range(WORD_BITS - _CHECK_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
