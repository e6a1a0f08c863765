"""Trie-based set similarity join within a single bounded-size cell of sorted sets.

Indexed sets are stored as paths in a trie. All probe sets traverse it together, each tracking its
running overlap, so a shared prefix is compared only once. A subtree is pruned for a probe as soon
as the remaining elements, in the probe or below the node, are too few to reach the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np

from sparkcurves.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)


class SimilarityMatches(NamedTuple):
    """An indexed set, its matching probe sets, and their Jaccard similarities."""

    stored: int
    probes: np.ndarray
    similarities: np.ndarray


@dataclass
class _TrieNode:
    """A radix trie node with pruning bounds over all sets in its subtree."""

    edge: np.ndarray
    children: dict[int, Self] = field(default_factory=dict)
    members: list[int] = field(default_factory=list)
    longest_rest: int = 0
    smallest_size: float = math.inf

    def add(self, set_id: int, path: np.ndarray, size: int) -> None:
        node = self
        while True:
            node.longest_rest = max(node.longest_rest, len(path))
            node.smallest_size = min(node.smallest_size, size)
            if not len(path):
                node.members.append(set_id)
                return
            node = node._child_along(path)
            path = path[len(node.edge) :]

    def _child_along(self, path: np.ndarray) -> Self:
        """Get or create the child whose edge is a prefix of ``path``, splitting an edge if needed."""
        child = self.children.setdefault(int(path[0]), _TrieNode(path))
        min_length = min(len(path), len(child.edge))
        prefix_length = int(
            np.append(path[:min_length] != child.edge[:min_length], True).argmax()
        )
        if prefix_length == len(child.edge):
            return child
        prefix, child.edge = child.edge[:prefix_length], child.edge[prefix_length:]
        max_suffix_length = child.longest_rest + len(child.edge)
        split_node = _TrieNode(
            prefix,
            {int(child.edge[0]): child},
            [],
            max_suffix_length,
            child.smallest_size,
        )
        self.children[int(path[0])] = split_node
        return split_node


class _TriePaths:
    """Sets stored as rank arrays and bitsets, excluding elements that occur in only one set."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        _, inverse, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[inverse]
        self._ranks = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
        self.lengths = list_sums(is_shared, offsets)
        self._offsets = lengths_to_offsets(self.lengths)
        self._row_words = int(self._ranks.max(initial=0)) // 64 + 1
        self._places = (
            parent_indices(self._offsets) * (64 * self._row_words) + self._ranks
        )
        self._bits = np.zeros(len(self.lengths) * self._row_words, np.uint64)
        word_indices, masks = _to_bitset_words(self._places)
        self._bits[word_indices] = masks

    def of(self, set_id: int) -> np.ndarray:
        return self._ranks[self._offsets[set_id] : self._offsets[set_id + 1]]

    def overlaps(self, probes: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Count the elements each probe shares with ``edge``."""
        word_indices, masks = _to_bitset_words(edge)
        intersection = (
            self._bits[probes[:, None] * self._row_words + word_indices] & masks
        )
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)

    def remaining(self, probes: np.ndarray, rank: int) -> np.ndarray:
        """Count the elements of each probe that come after ``rank``."""
        suffix_starts = np.searchsorted(
            self._places, probes * (64 * self._row_words) + rank, "right"
        )
        return self._offsets[probes + 1] - suffix_starts


def _to_bitset_words(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert ascending bit ``positions`` to 64-bit word indices and a bitmask for each word."""
    word_starts = run_offsets(positions >> 6)[:-1]
    bits = np.uint64(1) << (positions & 63).view(np.uint64)
    return positions[word_starts] >> 6, np.bitwise_or.reduceat(bits, word_starts)


def find_similar_sets(
    elements: np.ndarray,
    offsets: np.ndarray,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> Iterator[SimilarityMatches]:
    """Yield indexed sets with the probe sets that meet ``threshold``, excluding self-matches.

    Args:
        elements: Concatenated elements of all sets, ascending within each set.
        offsets: Start offset of each set in ``elements``.
        indexed_ids: Indices of the sets to insert into the trie.
        probe_ids: Indices of the sets to look up.
        threshold: Minimum Jaccard similarity. Must be greater than 0.
    """

    def meets_threshold(overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return threshold.denominator * overlap >= threshold.numerator * (
            size_sums - overlap
        )

    paths = _TriePaths(elements, offsets)
    sizes = np.diff(offsets)
    is_candidate = meets_threshold(paths.lengths, sizes + paths.lengths) & (sizes > 0)
    root = _TrieNode(elements[:0])
    for set_id in indexed_ids[is_candidate[indexed_ids]].tolist():
        root.add(set_id, paths.of(set_id), int(sizes[set_id]))

    probe_ids = probe_ids[is_candidate[probe_ids]]
    stack = [(child, probe_ids, 0) for child in root.children.values()]
    while stack:
        node, probes, overlaps = stack.pop()
        overlaps = overlaps + paths.overlaps(probes, node.edge)
        max_remaining_overlap = np.minimum(
            paths.remaining(probes, node.edge[-1]), node.longest_rest
        )
        can_match = meets_threshold(
            overlaps + max_remaining_overlap, sizes[probes] + node.smallest_size
        )
        if not can_match.any():
            continue
        probes, overlaps = probes[can_match], overlaps[can_match]
        for set_id in node.members:
            size_sums = sizes[probes] + sizes[set_id]
            is_match = meets_threshold(overlaps, size_sums) & (probes != set_id)
            yield SimilarityMatches(
                set_id, probes[is_match], (overlaps / (size_sums - overlaps))[is_match]
            )
        stack += [(child, probes, overlaps) for child in node.children.values()]
