"""Hash functions for words, shingles and byte windows, returning arrays of unsigned 64-bit integers."""

import numpy as np
from xxhash import xxh3_64_intdigest

# SplitMix64 increment and multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to each value."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def word_hashes(content: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    words = content.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each shingle of `size` consecutive words. Shorter non-empty input yields a single shingle."""
    size = max(min(size, len(words)), 1)
    n_shingles = len(words) - size + 1
    hashes = words[:n_shingles]
    for offset in range(1, size):
        hashes = hashes * GOLDEN_RATIO_64 + words[offset : offset + n_shingles]
    return mix(hashes)


def window_hashes(content: bytes, size: int) -> np.ndarray:
    """Compute a polynomial rolling hash of each `size`-byte window. Suitable for partitioning, not equality checks."""
    powers = np.cumprod(np.full(len(content), GOLDEN_RATIO_64))
    prefix_sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(np.frombuffer(content, np.uint8) * powers[::-1], out=prefix_sums[1:])
    return (
        (prefix_sums[size:] - prefix_sums[:-size])
        * powers[: len(content) - size + 1]
        * _inverse_power(len(content) - size)
    )


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `size` values."""
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _inverse_power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(GOLDEN_RATIO_64), -exponent, 2**64))
