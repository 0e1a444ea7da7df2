"""Locality-sensitive hashing (LSH): split signatures into bands so that similar sets share a bucket."""

from dataclasses import dataclass
from math import ceil, log, log1p

import numpy as np

from rooftally.llm.hashing import GOLDEN_RATIO_64, mix


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if their signatures match on all `rows` values in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tune(cls, threshold: float, recall: float, max_values: int) -> "Banding":
        """Return the most selective banding of up to `max_values` values that achieves `recall` at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
            )
        if threshold == 1:
            return cls(1, max_values)
        best = None
        for rows in range(1, max_values + 1):
            bands = ceil(log(1 - recall) / log1p(-(threshold**rows)))
            if bands * rows > max_values:
                break
            best = cls(bands, rows)
        if best is None:
            raise ValueError(
                f"{max_values} values cannot give a recall of {recall} at a similarity of {threshold}."
            )
        return best

    @property
    def n_values(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the collision probability of two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit bucket key per band, for one signature or for each row of a signature matrix."""
        hashes = mix(
            signatures.astype(np.uint64)
            + GOLDEN_RATIO_64 * np.arange(self.n_values, dtype=np.uint64)
        )
        return (
            hashes.reshape(*signatures.shape[:-1], self.bands, self.rows)
            .sum(axis=-1)
            .view(np.int64)
        )
