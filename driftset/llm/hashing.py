"""Word and n-gram hashing on arrays of unsigned 64-bit integers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), "<u4")


def hash_ngrams(symbols: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per sliding window of ``n`` symbols."""
    num_ngrams = max(len(symbols) - n + 1, 0)
    hashes = np.full(num_ngrams, n, np.uint64)
    for offset in range(n):
        hashes *= GOLDEN_GAMMA
        hashes += symbols[offset : offset + num_ngrams]
    return mix64(hashes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    return values[run_starts(values)]


def find_in_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values found in an ascending array, and their indices in that array."""
    indices = np.searchsorted(sorted_values, values)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == values[found]
    return found, indices[found]
