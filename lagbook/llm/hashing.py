"""Deterministic, platform-independent 64-bit hashes of words, shingles and characters."""

from collections.abc import Iterable

import numpy as np
import xxhash

# Odd constants from the SplitMix64 generator.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection with full avalanche, to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each shingle of ``size`` word hashes. Shorter non-empty input yields one shingle."""
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    shingles = hashes[:count]
    for offset in range(1, size):
        shingles = shingles * HASH_BASE + hashes[offset : offset + count]
    return mix64(shingles)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order. Faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
