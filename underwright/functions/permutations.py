"""Seeded permutations of any size that tasks can index into without materializing them."""

from __future__ import annotations

import numpy as np
from numpy.typing import ArrayLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_FEISTEL_ROUNDS = 6


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def permute_indices(
    indices: np.ndarray, sizes: ArrayLike, keys: np.ndarray
) -> np.ndarray:
    """Return the value at each index in the permutation of ``range(size)`` seeded by the corresponding unsigned key.

    Uses a Feistel network over the next power of four, with cycle walking until the value is in range.
    """
    indices, sizes, keys = np.broadcast_arrays(indices, sizes, keys)
    half_bits = np.maximum((np.frexp(sizes - 1.0)[1] + 1) // 2, 1).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + GOLDEN_GAMMA)
            left, right = right, left ^ (mix64(key ^ right) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)
