"""Euclidean locality-sensitive hashing (LSH) of unit vectors using quantized Gaussian projections.

The Gaussian is 2-stable: the projections of two vectors differ by their distance times a standard normal variable.
Quantizing a projection into cells therefore makes nearby vectors collide more often than distant ones, with a known
probability. See Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive hashing scheme based on p-stable
distributions" (2004).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

_CELL_WIDTH_IN_RADII = 4
_MIN_RADIUS = 1e-3
_MIN_PROJECTIONS = 6
# Comparing a vector with this many others in one matrix product costs about as much as shuffling it once.
_FALSE_POSITIVES_PER_BUCKET = 256
_GRID = 2.0**20


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two vectors ``distance`` apart fall in the same cell of one projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


@dataclass(frozen=True)
class StableHash:
    """LSH with ``tables`` hash functions, each quantizing ``projections`` random projections to cells of ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0
    _drawn: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def tuned(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> "StableHash":
        """Choose enough projections to limit false positives and enough tables to reach ``recall`` at ``min_cosine``.

        Recall is independent of the number of vectors, and is higher for more similar pairs.
        """
        radius = max(math.sqrt(2 - 2 * min_cosine), _MIN_RADIUS)
        width = _CELL_WIDTH_IN_RADII * radius
        p_near = collision_probability(radius, width)
        p_far = collision_probability(math.sqrt(2), width)
        projections = max(
            _MIN_PROJECTIONS,
            math.ceil(
                math.log(_FALSE_POSITIVES_PER_BUCKET / max(num_vectors, 1), p_far)
            ),
        )
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections))),
            projections,
            width,
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray, tables: Sequence[int]) -> np.ndarray:
        """Return each unit vector's bucket in the given hash tables, with one row per table.

        Vectors and projection directions are rounded to a grid on which their dot products are exact, so buckets are
        deterministic across machines and batches.
        """
        rounded = np.round(unit_vectors * _GRID) / _GRID
        buckets = np.empty((len(tables), len(unit_vectors)), np.int64)
        for row, table in enumerate(tables):
            directions, offsets, multipliers = self._function(
                table, unit_vectors.shape[1]
            )
            cells = np.floor((rounded @ directions + offsets) / self.width).astype(
                np.int64
            )
            buckets[row] = cells @ multipliers[1:] + multipliers[0]
        return buckets

    def _function(
        self, table: int, dimensions: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if (table, dimensions) not in self._drawn:
            rng = np.random.default_rng([self.seed, table, dimensions])
            self._drawn[table, dimensions] = (
                np.round(rng.standard_normal((dimensions, self.projections)) * _GRID)
                / _GRID,
                rng.uniform(0, self.width, self.projections),
                rng.integers(-(2**63), 2**63, self.projections + 1),
            )
        return self._drawn[table, dimensions]
