"""Scan lists of vectors for a block of queries using adaptive dimension sampling (ADSampling).

After a random rotation, the first d of D dimensions account for about d/D of any squared distance.
After each block of dimensions, a candidate is therefore tested against the hypothesis that it lies
within the query's current k-th nearest distance, and pruned if its partial distance is too large
(Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and efficient
distance comparison operations", 2023).
"""

from typing import NamedTuple, Self

import numpy as np

from sparkcurves.llm.arrays import run_offsets, spans

# Number of coordinate values, across all query-candidate pairs, held in memory at once.
_VALUES_PER_TILE = 1 << 22
# Rounding error in partial distances scales with the vector norms and must not cause ties to be pruned.
_ROUNDING_TOLERANCE = 1e-12


class Vectors(NamedTuple):
    """Vector ids, original values, and rotated values split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]

    def take(self, rows: np.ndarray | slice) -> Self:
        return Vectors(
            self.ids[rows], self.originals[rows], [block[rows] for block in self.blocks]
        )


class Matches(NamedTuple):
    """Pairs of query row index and candidate id, with their exact distances."""

    queries: np.ndarray
    ids: np.ndarray
    distances: np.ndarray


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between rows of ``left`` and ``right``."""
    return squared_norms(left)[:, None] - 2 * left @ right.T + squared_norms(right)


class TopKScanner:
    """Tracks in ``best`` each query's ``k`` nearest neighbours within its radius, excluding itself.

    The probability of wrongly pruning a candidate inside the radius decays like ``exp(-margin²)``.
    With an infinite margin, no such candidate is pruned before its last block.
    """

    def __init__(self, queries: Vectors, radii: np.ndarray, k: int, margin: float):
        self._queries = queries
        self._k = k
        self._margin = margin
        self.radii = radii.copy()
        self.best = Matches(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def visit(self, rows: np.ndarray, candidates: Vectors) -> None:
        """Scan one candidate list for the queries at ``rows`` and tighten their ``radii``."""
        queries, start = self._queries.take(rows), 0
        while len(rows) and start < len(candidates.ids):
            tile_size = max(_VALUES_PER_TILE // queries.originals.size, 1)
            if np.isinf(self.radii[rows]).any():
                # Use a small tile so that these queries get a finite radius quickly.
                tile_size = min(tile_size, 4 * self._k)
            tile = slice(start, start + tile_size)
            start = start + tile_size
            query_idx, candidate_idx = prune_candidates(
                queries, self.radii[rows], candidates, tile, self._margin
            )
            diffs = queries.originals[query_idx] - candidates.originals[candidate_idx]
            self._add(
                Matches(
                    rows[query_idx],
                    candidates.ids[candidate_idx],
                    np.sqrt((diffs**2).sum(axis=1)),
                )
            )

    def _add(self, matches: Matches) -> None:
        is_valid = matches.distances <= self.radii[matches.queries]
        is_valid &= matches.ids != self._queries.ids[matches.queries]
        if is_valid.any():
            merged = Matches(
                *(np.append(old, new[is_valid]) for old, new in zip(self.best, matches))
            )
            self.best, ranks = _top_k_matches(merged, self._k)
            is_kth = ranks == self._k - 1
            self.radii[self.best.queries[is_kth]] = self.best.distances[is_kth]


def prune_candidates(
    queries: Vectors, radii: np.ndarray, candidates: Vectors, tile: slice, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate row indices of the pairs in ``tile`` that survive pruning."""
    n_dims = np.cumsum([block.shape[1] for block in queries.blocks])
    ratios = np.minimum(n_dims / n_dims[-1] * (1 + margin / np.sqrt(n_dims)) ** 2, 1)
    limits = radii**2 * (
        1 + _ROUNDING_TOLERANCE
    ) + _ROUNDING_TOLERANCE * squared_norms(queries.originals)

    partial_dist = squared_distances(queries.blocks[0], candidates.blocks[0][tile])
    query_idx, candidate_idx = np.nonzero(partial_dist <= ratios[0] * limits[:, None])
    partial_dist = partial_dist[query_idx, candidate_idx]
    candidate_idx = candidate_idx + tile.start
    for ratio, query_block, candidate_block in zip(
        ratios[1:], queries.blocks[1:], candidates.blocks[1:]
    ):
        partial_dist += squared_norms(
            query_block[query_idx] - candidate_block[candidate_idx]
        )
        mask = partial_dist <= ratio * limits[query_idx]
        query_idx = query_idx[mask]
        candidate_idx = candidate_idx[mask]
        partial_dist = partial_dist[mask]
    return query_idx, candidate_idx


def _top_k_matches(matches: Matches, k: int) -> tuple[Matches, np.ndarray]:
    """Return each query's top ``k`` matches by distance and then id, with their zero-based ranks."""
    order = np.lexsort((matches.ids, matches.distances, matches.queries))
    counts = np.diff(run_offsets(matches.queries[order]))
    ranks = spans(np.zeros_like(counts), counts)
    return Matches(*(column[order[ranks < k]] for column in matches)), ranks[ranks < k]
