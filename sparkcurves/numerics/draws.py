"""Poisson bootstrap counts derived from per-row seeds, so that task retries are deterministic."""

import math

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_UNIFORM_LEVELS = 2**16


def _build_poisson_lookup() -> np.ndarray:
    """Build the inverse CDF table that maps each 16-bit uniform draw to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
    return np.searchsorted(
        cdf, (np.arange(_UNIFORM_LEVELS) + 0.5) / _UNIFORM_LEVELS
    ).astype(np.uint8)


def draw_poisson_counts(row_seeds: np.ndarray, n_resamples: int) -> np.ndarray:
    """Return how many times each row appears in each resample, given its 64-bit seed."""
    increments = np.arange(
        1, math.ceil(n_resamples / 4) + 1, dtype=np.uint64
    ) * np.uint64(_SPLITMIX_INCREMENT)
    bits = row_seeds.view(np.uint64)[:, None] + increments
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        bits = (bits ^ (bits >> shift)) * np.uint64(multiplier)
    uniforms = (bits ^ (bits >> 31)).astype("<u8").view("<u2")
    return _build_poisson_lookup()[uniforms[:, :n_resamples]]
