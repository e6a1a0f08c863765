"""Exact nearest-centroid search in a codebook of integer vectors, using ball k-means.

The vectors assigned to a centroid form a *ball* around it. By the triangle inequality, they can be
reassigned to another centroid only if half the distance between the centroids is within the ball's
radius, which makes that centroid a *neighbour*. The neighbours' half distances divide the ball into
a stable core, whose vectors keep their assignment without any comparison, and rings: a vector in
the i-th ring can move only to one of the i nearest neighbours (Xia et al., "Ball k-means: fast
adaptive clustering with no bounds", 2020).

All distances are squared and integer-valued, so every comparison is exact.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from sparkcurves.llm.arrays import run_offsets

# Integers below this are exact as doubles, for which matrix multiplication is much faster.
_MAX_EXACT_DOUBLE_INT = 2**53


class Assignment(NamedTuple):
    """Each vector's nearest centroid and squared distance, and the number of distances computed."""

    entries: np.ndarray
    errors: np.ndarray
    n_compared: int


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


class CodebookIndex:
    """A codebook index that stores, for each centroid, all centroids sorted by distance from it."""

    def __init__(self, centroids: np.ndarray):
        self._entries = centroids
        self._norms = _squared_norms(centroids)
        pairwise_distances = (
            self._norms[:, None] - 2 * centroids @ centroids.T + self._norms
        )
        self._by_distance = np.argsort(pairwise_distances, axis=1, kind="stable")
        self._gaps = np.take_along_axis(pairwise_distances, self._by_distance, axis=1)

    def assign(self, vectors: np.ndarray, labels: np.ndarray) -> Assignment:
        """Assign each vector to its nearest centroid, breaking ties by lowest index.

        ``labels`` holds the initial assignments. They don't affect the result, but closer initial
        centroids require fewer comparisons.
        """
        rings = self._rings(_squared_norms(vectors - self._entries[labels]), labels)
        max_abs = max(
            int(np.abs(vectors).max(initial=0)), int(np.abs(self._entries).max())
        )
        dtype = (
            float
            if 3 * vectors.shape[1] * max_abs**2 < _MAX_EXACT_DOUBLE_INT
            else np.int64
        )
        centroids = self._entries.astype(dtype)
        norms = self._norms.astype(dtype)

        # Batch each ball's rings (1, 2-3, 4-7, ...) so that a band needs only one matrix product.
        active = np.flatnonzero(rings)
        bands = np.frexp(rings)[1]
        active = active[np.lexsort((rings[active], labels[active]))]
        doubled = 2 * vectors[active].astype(dtype)
        nearest = labels.copy()
        n_compared = len(labels)
        for start, end in pairwise(run_offsets(labels[active], bands[active]).tolist()):
            outermost = active[end - 1]
            candidates = np.sort(
                self._by_distance[labels[outermost], : rings[outermost] + 1]
            )
            distances = norms[candidates] - doubled[start:end] @ centroids[candidates].T
            nearest[active[start:end]] = candidates[distances.argmin(axis=1)]
            n_compared += distances.size
        return Assignment(
            nearest, _squared_norms(vectors - self._entries[nearest]), n_compared
        )

    def _rings(self, distances: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each vector's ring index within its ball, where 0 is the stable core.

        A vector on a boundary belongs to the outer ring, since tie-breaking may reassign it.
        """
        rings = np.zeros(len(labels), np.int64)
        order = np.argsort(labels, kind="stable")
        for start, end in pairwise(run_offsets(labels[order]).tolist()):
            members = order[start:end]
            centroid_distances = self._gaps[labels[members[0]], 1:]
            diameters = 4 * distances[members]
            neighbour_distances = centroid_distances[
                centroid_distances <= diameters.max()
            ]
            if len(neighbour_distances):
                rings[members] = np.searchsorted(
                    neighbour_distances, diameters, "right"
                )
        return rings
