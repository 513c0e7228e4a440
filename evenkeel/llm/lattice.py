"""Locality-sensitive hashing of unit vectors with the E8 lattice (Jégou et al. 2008).

Each table randomly projects a vector onto a few 8-dimensional blocks and decodes each block to its
nearest lattice point. Together these points identify the vector's home cell. Its probes are the
neighbouring cells (one lattice step away in a single block) with the closest boundaries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import combinations, product

import numpy as np

# The 240 shortest vectors of E8: the offsets from a lattice point to its nearest neighbours.
ROOTS = np.array(
    [
        sign_i * np.eye(8)[i] + sign_j * np.eye(8)[j]
        for i, j in combinations(range(8), 2)
        for sign_i, sign_j in product((1, -1), repeat=2)
    ]
    + [signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0]
)

SKETCH_WORDS = 2

# Projections are scaled so that the per-coordinate difference of a pair at the similarity threshold
# has this standard deviation. Neighbouring lattice points are 1.41 apart.
_SPREAD = 0.17

# Blocks are added until a vector collides with about this many unrelated vectors per cell.
_RANDOM_COLLISIONS_PER_CELL = 16
_MAX_BLOCKS = 4

_NUM_TRIALS = 4000
_VECTOR_BATCH_SIZE = 64


@dataclass(frozen=True)
class LatticeHashTables:
    """``tables`` LSH tables of ``blocks`` lattices each, tuned for the threshold ``cosine``."""

    cosine: float
    tables: int
    blocks: int
    probes: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, cosine: float, recall: float, probes: int, seed: int
    ) -> LatticeHashTables:
        """Choose enough blocks to keep cells small and enough tables for ``recall`` at ``cosine``.

        With Gaussian projections the collision probability depends only on the angle, so an
        estimate from simulated pairs holds for any dataset.
        """
        # The difference between two unrelated (orthogonal) vectors spreads over this many cells.
        cells_per_block = (1 + 2 * math.pi * _SPREAD**2 / (1 - cosine)) ** 4
        blocks = math.ceil(
            math.log(max(num_vectors / _RANDOM_COLLISIONS_PER_CELL, 2))
            / math.log(cells_per_block)
        )
        single_table = cls(cosine, 1, min(blocks, _MAX_BLOCKS), probes, seed)
        rng = np.random.default_rng(seed)
        points = rng.uniform(0, 2, (_NUM_TRIALS, 1, single_table.blocks, 8))
        perturbed = points + rng.normal(0, _SPREAD, points.shape)
        a = single_table._cells(points, salt=0)
        b = single_table._cells(perturbed, salt=0)
        collision_prob = min(
            (probes_home_cell(a, b) | probes_home_cell(b, a)).mean(), 0.99
        )
        return replace(
            single_table,
            tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell keys for each vector and table: the home cell first, then the probes."""
        dimensions = unit_vectors.shape[1]
        directions, shifts = _random_projection(
            self.seed, dimensions, self.tables * self.blocks * 8
        )
        scale = _SPREAD / math.sqrt(2 - 2 * self.cosine)
        points = _quantize(unit_vectors) @ directions * scale + shifts
        points = points.reshape(len(unit_vectors), self.tables, self.blocks, 8)
        batches = np.array_split(points, 1 + len(unit_vectors) // _VECTOR_BATCH_SIZE)
        return np.concatenate([self._cells(batch, dimensions) for batch in batches])

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's SimHash sketch (projection signs) as ``SKETCH_WORDS`` integers."""
        directions, _ = _random_projection(
            self.seed + 1, unit_vectors.shape[1], 64 * SKETCH_WORDS
        )
        return np.packbits(_quantize(unit_vectors) @ directions > 0, axis=1).view(
            np.int64
        )

    @property
    def sketch_distance(self) -> float:
        """Hamming distance cutoff: four standard deviations above the mean at the threshold."""
        num_bits = 64 * SKETCH_WORDS
        flip_prob = math.acos(self.cosine) / math.pi
        return (
            num_bits * flip_prob
            + 4 * math.sqrt(num_bits * flip_prob * (1 - flip_prob))
            + 1
        )

    def _cells(self, points: np.ndarray, salt: int) -> np.ndarray:
        """Hash lattice points with a random linear function, so a lattice step adds a constant."""
        rng = np.random.default_rng((self.seed, salt))
        coefficients = rng.integers(-(2**63), 2**63, (self.tables, self.blocks, 9))
        home = nearest_lattice_points(points)
        terms = (2 * home).astype(np.int64) * coefficients[..., :8]
        keys = terms.sum(axis=(2, 3))[..., None] + coefficients[:, :1, 8]
        key_deltas = (coefficients[..., :8] @ (2 * ROOTS).astype(np.int64).T).reshape(
            1, self.tables, -1
        )
        probe_scores = _quantize(home - points).reshape(-1, 8) @ ROOTS.T
        probe_scores = probe_scores.reshape(len(points), *key_deltas.shape[1:])
        nearest = np.argpartition(probe_scores, self.probes, axis=2)[..., : self.probes]
        return np.concatenate(
            (keys, keys + np.take_along_axis(key_deltas, nearest, axis=2)), axis=2
        )


def probes_home_cell(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Check, per table, whether a vector's home or probed cells include the other's home cell."""
    return (cells == other_cells[..., :1]).any(axis=-1)


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Decode to E8 along the last axis, as the union of D8 and D8 + 1/2 (Conway and Sloane)."""
    integer_points = _nearest_in_d8(points)
    half_points = _nearest_in_d8(points - 0.5) + 0.5
    errors = [
        np.square(points - candidate).sum(axis=-1, keepdims=True)
        for candidate in (integer_points, half_points)
    ]
    return np.where(errors[0] <= errors[1], integer_points, half_points)


def _nearest_in_d8(points: np.ndarray) -> np.ndarray:
    """Return the nearest points in D8, the integer vectors with an even sum.

    If rounding gives an odd sum, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + is_odd * is_max_error * np.where(error < 0, -1, 1)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed precision so dot products are exact and cells match across machines."""
    return np.rint(values * 2**20) / 2**20


@lru_cache(maxsize=8)
def _random_projection(
    seed: int, dimensions: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng((seed, dimensions, count))
    return _quantize(rng.normal(size=(dimensions, count))), rng.uniform(0, 2, count)
