"""A run-length Burrows-Wheeler index with suffix array samples at run boundaries (Gagie, Navarro and Prezza, 2020).

The more repetitive a collection is, the fewer runs it has. When two adjacent rows of the transform (BWT) are in
the same run, their suffixes still match after both are extended one symbol to the left. Every match between
adjacent rows therefore originates at a run boundary, so the boundary samples are enough to find all of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rooftally.llm.hashing import run_starts

_BYTE_VALUES = 256
# Limits on the symbols compared in one iteration: per match, and across all matches.
_MAX_STRIDE = 512
_SYMBOL_BATCH_SIZE = 2**18


def concatenate(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one symbol array, plus their start offsets. Each text ends in a unique sentinel."""
    lengths = np.array([len(text) + 1 for text in texts])
    ends = np.cumsum(lengths)
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int32)
    symbols[ends - 1] = _BYTE_VALUES + np.arange(len(texts))
    return symbols, ends - lengths


@dataclass(frozen=True)
class RunIndex:
    """The symbol, length, and first and last suffix array entries of each BWT run."""

    heads: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> "RunIndex":
        """Index the output of `concatenate`. The full suffix array is discarded after sampling."""
        suffix_array = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        starts = run_starts(bwt)
        lengths = np.diff(starts, append=len(symbols))
        return cls(
            bwt[starts],
            lengths,
            suffix_array[starts],
            suffix_array[starts + lengths - 1],
        )

    def matching_statistics(self, symbols: np.ndarray) -> np.ndarray:
        """Return, for each position in the indexed text, the length of the longest match starting elsewhere.

        The text is scanned from left to right. The current match shrinks by one symbol per step, and a longer one
        can only begin at a sampled position, where it is compared with the sample across the run boundary.
        """
        prev_suffixes = self.last_suffixes[:-1]
        next_suffixes = self.first_suffixes[1:]
        lcp = _common_prefix_lengths(symbols, prev_suffixes, next_suffixes)
        positions = np.arange(len(symbols))
        match_ends = positions.copy()
        match_ends[prev_suffixes] = prev_suffixes + lcp
        match_ends[next_suffixes] = np.maximum(
            match_ends[next_suffixes], next_suffixes + lcp
        )
        return np.maximum.accumulate(match_ends) - positions


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    bits = int(symbols.max()).bit_length()
    prefix_length = 63 // bits
    keys = np.zeros(size, np.int64)
    for offset in range(min(prefix_length, size)):
        keys[: size - offset] |= symbols[offset:].astype(np.int64) << (
            bits * (prefix_length - 1 - offset)
        )

    ranks = np.empty(size, np.int64)
    rows = np.arange(size)
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    while len(rows):
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        ranks[suffixes] = group_starts = np.maximum.accumulate(rows * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = group_starts[tied] * size + ranks[suffixes + prefix_length]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        suffixes = suffixes[order]
        prefix_length = 2 * prefix_length

    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks] = np.arange(size)
    return suffix_array


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of suffix positions."""
    windows = sliding_window_view(np.pad(symbols, (0, _MAX_STRIDE)), _MAX_STRIDE)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        stride = min(max(_SYMBOL_BATCH_SIZE // len(active), 8), _MAX_STRIDE)
        offsets = lengths[active]
        mismatches = (
            windows[left[active] + offsets, :stride]
            != windows[right[active] + offsets, :stride]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] = offsets + np.where(
            has_mismatch, mismatches.argmax(axis=1), stride
        )
        active = active[~has_mismatch]
    return lengths
