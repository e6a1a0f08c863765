"""A two-level inverted file (IVF) vector index: coarse regions, each split into inverted lists.

The *region* centroids are fitted on a sample and sent to every task. The entries of each region are
then clustered locally into *lists*, whose size stays roughly constant as the table grows. A query
probes the nearest regions and prunes any list whose bounding sphere lies entirely outside its
search radius.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from sparkcurves.llm.arrays import run_offsets
from sparkcurves.llm.dimension_scan import (
    Matches,
    TopKScanner,
    Vectors,
    squared_distances,
)

NUM_NEIGHBOURS = 10
BLOCK_DIMENSIONS = 16

_SAMPLES_PER_REGION = 16
_KMEANS_ITERATIONS = 12
_CALIBRATION_QUERIES = 256
_SEED = 26
# The rounding error in centroid distances scales with the vector norms.
_ROUNDING_TOLERANCE = 1e-6


def fit_kmeans(vectors: np.ndarray, n_clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means and return up to ``n_clusters`` centroids and each vector's cluster label."""
    centroids = np.random.default_rng(_SEED).permutation(np.unique(vectors, axis=0))[
        :n_clusters
    ]
    for _ in range(_KMEANS_ITERATIONS if len(centroids) > 1 else 1):
        labels = squared_distances(vectors, centroids).argmin(axis=1)
        centroids = np.stack(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids, squared_distances(vectors, centroids).argmin(axis=1)


@dataclass(frozen=True, eq=False)
class Quantizer:
    """The coarse quantizer of an index, fitted on a sample and sent to every task."""

    rotation: np.ndarray
    centroids: np.ndarray
    n_probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, n_vectors: int, target_recall: float) -> Self:
        """Cluster the sample and calibrate ``n_probes`` to reach ``target_recall`` on it."""
        rng = np.random.default_rng(_SEED)
        rotation, _ = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))
        n_regions = max(
            min(math.isqrt(n_vectors), len(sample) // _SAMPLES_PER_REGION), 1
        )
        centroids, labels = fit_kmeans(sample, n_regions)

        queries = sample[rng.permutation(len(sample))[:_CALIBRATION_QUERIES]]
        neighbours = squared_distances(queries, sample).argsort(axis=1)[
            :, 1 : NUM_NEIGHBOURS + 1
        ]
        region_ranks = (
            squared_distances(queries, centroids).argsort(axis=1).argsort(axis=1)
        )
        probes_needed = 1 + np.take_along_axis(region_ranks, labels[neighbours], axis=1)
        n_probes = (
            np.quantile(probes_needed, target_recall, method="higher")
            if probes_needed.size
            else 1
        )
        return cls(rotation, centroids, int(n_probes))

    def rotated(self, ids: np.ndarray, vectors: np.ndarray) -> Vectors:
        """Return the vectors together with their rotated values, split into column blocks."""
        split_points = range(BLOCK_DIMENSIONS, len(self.rotation), BLOCK_DIMENSIONS)
        blocks = [
            vectors @ columns
            for columns in np.split(self.rotation, split_points, axis=1)
        ]
        return Vectors(ids, vectors, blocks)


class Shard:
    """The index entries held by one task, grouped by region and inverted list."""

    def __init__(
        self,
        quantizer: Quantizer,
        entries: Vectors,
        regions: np.ndarray,
        list_ids: np.ndarray,
    ):
        order = np.lexsort((entries.ids, list_ids, regions))
        offsets = run_offsets(regions[order], list_ids[order])
        self._lists = [
            entries.take(order[start:end]) for start, end in pairwise(offsets)
        ]
        self._region_centroids = quantizer.centroids[regions[order[offsets[:-1]]]]
        self._centroids = np.stack(
            [inv_list.originals.mean(axis=0) for inv_list in self._lists]
        )
        residuals = (
            inv_list.originals - centroid
            for inv_list, centroid in zip(self._lists, self._centroids)
        )
        self._radii = np.array(
            [np.linalg.norm(residual, axis=1).max() for residual in residuals]
        )

    def search(
        self,
        queries: Vectors,
        probe_cutoffs: np.ndarray,
        radii: np.ndarray,
        k: int,
        margin: float,
    ) -> Matches:
        """Scan the regions within each query's squared ``probe_cutoffs``, nearest list first."""
        region_sq_distances = squared_distances(
            queries.originals, self._region_centroids
        )
        is_probed = region_sq_distances <= probe_cutoffs[:, None]
        distances = np.sqrt(
            np.abs(squared_distances(queries.originals, self._centroids))
        )
        tolerance = _ROUNDING_TOLERANCE * (
            distances + np.linalg.norm(queries.originals, axis=1, keepdims=True)
        )
        lower_bounds = distances - self._radii - tolerance
        nearest_list = np.where(is_probed, distances, np.inf).argmin(axis=1)

        scanner = TopKScanner(queries, radii, k, margin)
        for is_first_pass in (True, False):
            for list_idx, inv_list in enumerate(self._lists):
                should_scan = is_probed[:, list_idx] & (
                    (nearest_list == list_idx) == is_first_pass
                )
                within_radius = ~(lower_bounds[:, list_idx] > scanner.radii)
                scanner.visit(np.flatnonzero(should_scan & within_radius), inv_list)
        return scanner.best
