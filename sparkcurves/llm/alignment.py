"""Longest common subsequence (LCS) of two lists of lines, computed in linear space."""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from sparkcurves.llm.arrays import lengths_to_offsets

_MAX_CACHED_LINES = 256


def shared_line_mask(lines: Sequence[str], other_lines: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the ``lines`` that form one LCS with ``other_lines``."""
    line_ids = {
        line: line_id
        for line_id, line in enumerate(set(lines).intersection(other_lines))
    }
    indices = [index for index, line in enumerate(lines) if line in line_ids]
    left = np.array([line_ids[lines[index]] for index in indices], np.int32)
    right = np.array(
        [line_ids[line] for line in other_lines if line in line_ids], np.int32
    )
    mask = np.zeros(len(lines), bool)
    mask[indices] = _lcs_mask(left, right)
    return mask


def _lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Match the common prefix and suffix, then align the rest with Hirschberg's algorithm."""
    mask = np.ones(len(left), bool)
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    middle = slice(prefix_len, len(left) - suffix_len)
    left = left[middle]
    right = right[prefix_len : len(right) - suffix_len]
    if len(left) < 2 or len(right) == 0:
        mask[middle] = len(left) == 1 and left[0] in right
        return mask
    half = len(left) // 2
    forward = _lcs_lengths(left[:half], right)
    backward = _lcs_lengths(left[half:][::-1], right[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    half_masks = _align_half(left[:half], right[:split]), _align_half(
        left[half:], right[split:]
    )
    mask[middle] = np.concatenate(half_masks)
    return mask


def _align_half(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Align one half of a split, skipping lines whose only matches are in the other half."""
    mask = np.zeros(len(left), bool)
    indices = np.flatnonzero(np.isin(left, right))
    mask[indices] = _lcs_mask(left[indices], right[np.isin(right, left)])
    return mask


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``.

    Adjacent cells in a row of the dynamic programming table differ by 0 or 1, so the row can be
    stored as a bit vector in one integer and updated with a single addition (Hyyrö, "Bit-parallel
    LCS-length computation revisited", 2004).
    """

    @lru_cache(_MAX_CACHED_LINES)
    def get_match_bits(line_id: int) -> int:
        return int.from_bytes(
            np.packbits(right == line_id, bitorder="little"), "little"
        )

    row_bits = all_ones = (1 << len(right)) - 1
    for line_id in left.tolist():
        matches = row_bits & get_match_bits(line_id)
        row_bits = ((row_bits + matches) | (row_bits - matches)) & all_ones
    deltas = np.frombuffer(
        (row_bits ^ all_ones).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return lengths_to_offsets(
        np.unpackbits(deltas, count=len(right), bitorder="little")
    )
