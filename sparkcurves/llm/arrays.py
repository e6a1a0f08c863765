"""NumPy helpers for ragged arrays: many short lists stored as flat values plus offsets."""

import numpy as np

# The multipliers of the SplitMix64 finaliser, and the 64-bit golden ratio.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers or booleans, or 0 for an empty list."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element and each one where any of the ``keys`` changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal ``keys``."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte range of ``data``, read in 8-byte words."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_words(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - bytes_left, 0)).astype(np.uint64)
        return mix64(
            mix64(words[positions] << excess_bits)
            + bytes_left.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_words(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_tail_words = (lengths[long_spans] - 1) // 8
        byte_offsets = 8 * spans(np.ones_like(long_spans), n_tail_words)
        span_ids = np.repeat(long_spans, n_tail_words)
        tail_hashes = hash_words(
            starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_words)[:-1]
        )
    return hashes
