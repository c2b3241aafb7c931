"""Vectorized hashing of numpy arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# The two multipliers of the SplitMix64 generator.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    values = values * _FIRST
    values ^= values >> 32
    values *= _SECOND
    return values


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    covered: int = 1,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` items in log(width) steps by combining possibly overlapping subwindows.

    Each input value already aggregates the ``covered`` items starting at its position.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_windows(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` items."""
    return mix64(
        reduce_sliding_windows(
            values, width, lambda left, right: mix64(left) + right, covered
        )
    )
