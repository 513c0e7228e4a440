"""Detect large cliques of unit vectors in which every pair meets a cosine similarity threshold.

Two vectors within half the threshold angle of the same centroid are within the full angle of each
other. A clique's matches can therefore be counted from its size, avoiding a quadratic pairwise
comparison. Centroids are estimated from a sample; they only affect how a match is found and never
introduce false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

NO_CLIQUE = -1

_MIN_SAMPLED_MEMBERS = 3
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Clique centroids. ``centres`` maps each vector dimension to a matrix of centroid rows."""

    cosine: float
    centres: Mapping[int, np.ndarray]

    @classmethod
    def found_in(cls, samples: Iterable[np.ndarray], threshold: float) -> Cliques:
        """Find cliques in ``samples``, which holds one matrix of unit vectors per dimension."""
        return cls(
            threshold,
            {sample.shape[1]: _find_centroids(sample, threshold) for sample in samples},
        )

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's clique ID from the first centroid in range, or ``NO_CLIQUE``."""
        dim = unit_vectors.shape[1]
        if not len(centroids := self.centres.get(dim, ())):
            return np.full(len(unit_vectors), NO_CLIQUE)
        is_close = (
            unit_vectors @ centroids.T
            >= math.cos(math.acos(self.cosine) / 2) + _ROUNDING_TOLERANCE
        )
        return np.where(
            is_close.any(axis=1), (dim << 32) + is_close.argmax(axis=1), NO_CLIQUE
        )


def _find_centroids(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centroids of the densest neighbourhoods, densest first."""
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    is_unassigned = np.ones(len(unit_vectors), bool)
    centroids = []
    for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        members = adjacency[row] & is_unassigned
        if is_unassigned[row] and members.sum() >= _MIN_SAMPLED_MEMBERS:
            direction = unit_vectors[members].sum(axis=0)
            centroids.append(direction / np.linalg.norm(direction))
            is_unassigned &= ~members
    return np.array(centroids)
