"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element generates points with exponential spacings and assigns them to random registers. A register stores only
the quantised negative log of its smallest point, which fits in 16 bits, so set union is an element-wise maximum.
"""

from math import ceil, log

import numpy as np

from rooftally.llm.hashing import GOLDEN_RATIO_64, mix

# With this logarithm base, signed 16-bit registers support sets of up to a few billion elements.
BASE = 1.001
_REGISTER_LIMITS = np.iinfo(np.int16)


def compute_registers(hashes: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute the sketch registers for a set of 64-bit hashes.

    An element stops generating points once they exceed every register's minimum, so a large set costs about one
    point per element, and a small one about n_registers * ln(n_registers) points in total.
    """
    minima = np.full(n_registers, np.inf)
    last_points = np.zeros(len(hashes))
    n_drawn = 0
    while len(hashes):
        batch_size = ceil(
            n_registers * (1 if n_drawn else log(n_registers) + 2) / len(hashes)
        )
        draws = mix(
            hashes
            + GOLDEN_RATIO_64
            * np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None]
        )
        spacings = -np.log(((draws >> 16) + 0.5) / 2.0**48) / n_registers
        spacings[0] += last_points
        points = np.cumsum(spacings, axis=0)
        np.minimum.at(
            minima,
            (((draws & 0xFFFF) * n_registers) >> 16).view(np.int64).ravel(),
            points.ravel(),
        )
        active = points[-1] < minima.max()
        hashes = hashes[active]
        last_points = points[-1][active]
        n_drawn = n_drawn + batch_size
    return np.clip(
        np.floor(1 - np.log(minima) / log(BASE)),
        _REGISTER_LIMITS.min,
        _REGISTER_LIMITS.max,
    ).astype(np.int16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity J between one set and each of the others by maximum likelihood.

    Let u and v be the two set sizes as fractions of their sum. For a base this close to 1, a register of the
    first set is greater with probability u - vJ, less with probability v - uJ and equal with probability J.
    The likelihood of the three counts is maximised at the smaller root of a quadratic.
    """
    p_greater = (sketch > other_sketches).mean(axis=1)
    p_less = (sketch < other_sketches).mean(axis=1)
    u = size / (size + other_sizes)
    v = 1 - u
    u_term = u**2 * (1 - p_greater)
    v_term = v**2 * (1 - p_less)
    return (
        u_term
        + v_term
        - np.sqrt((u_term - v_term) ** 2 + 4 * p_greater * p_less * (u * v) ** 2)
    ) / (2 * u * v)
