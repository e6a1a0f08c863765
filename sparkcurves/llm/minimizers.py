"""Find all periodic runs in a symbol sequence using multi-scale minimizers.

A *minimizer* is the n-gram with the smallest hash in a window of consecutive n-grams. It depends
only on the window, so within a run every minimizer recurs one period later. Periods are processed
in bands, with n set to the band's longest period. Such an n-gram spans a full period and cannot
recur any sooner, so each minimizer only needs to be paired with its next occurrence. These pairs
are the seeds, which are extended by direct symbol comparison. Each band takes roughly linear time,
however repetitive the sequence is.

Periods too short for a useful window are found by comparing the sequence with itself at each such
lag.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from sparkcurves.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    spans,
)

MAX_DIRECT_LAG = 8

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Runs(NamedTuple):
    """Periodic runs: spans in which symbols ``periods`` positions apart are equal."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray

    def take(self, indexer: np.ndarray) -> Self:
        return Runs(*(column[indexer] for column in self))


class PeriodBand(NamedTuple):
    """An inclusive range of periods, searched with n-grams of ``longest`` symbols."""

    shortest: int
    longest: int

    @property
    def window(self) -> int:
        """The largest window of n-grams that fits twice, one period apart, in three periods."""
        return 2 * self.shortest - self.longest + 1


def iter_period_bands(max_period: int) -> Iterator[PeriodBand]:
    """Yield bands growing by 1.5x from ``MAX_DIRECT_LAG`` until ``max_period`` is covered."""
    max_covered = MAX_DIRECT_LAG
    while max_covered < max_period:
        band = PeriodBand(max_covered + 1, max_covered * 3 // 2)
        yield band
        max_covered = band.longest


def find_periodic_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> Runs:
    """Return the maximal runs with their smallest periods, sorted by start and then period.

    ``offsets`` splits the symbols into texts, and no two texts may share a symbol. A run has at
    least ``min_length`` symbols and ``min_repeats`` periods. ``min_repeats`` must be at least 3.
    """

    def drop_short_runs(runs: Runs) -> Runs:
        return runs.take(
            runs.lengths >= np.maximum(min_repeats * runs.periods, min_length)
        )

    run_batches = [
        drop_short_runs(_find_runs_at_lag(symbols, lag))
        for lag in range(1, MAX_DIRECT_LAG + 1)
    ]
    text_lengths = np.diff(offsets)
    positions = np.arange(len(symbols))
    gram_hashes, gram_length = mix64(symbols + 1), 1
    for band in iter_period_bands(text_lengths.max(initial=0) // min_repeats):
        is_long_enough = text_lengths >= min_repeats * band.shortest
        if not is_long_enough.all():
            keep_mask = np.repeat(is_long_enough, text_lengths)
            symbols, gram_hashes, positions = (
                symbols[keep_mask],
                gram_hashes[keep_mask],
                positions[keep_mask],
            )
            text_lengths = text_lengths[is_long_enough]
        gram_hashes = _extend_gram_hashes(gram_hashes, gram_length, band.longest)
        gram_length = band.longest
        runs = drop_short_runs(
            _extend_seeds(symbols, *_find_seeds(gram_hashes, band), band)
        )
        run_batches.append(runs._replace(starts=positions[runs.starts]))

    runs = Runs(*map(np.concatenate, zip(*run_batches)))
    # Deduplicate: a run is also detected, with the same bounds, at multiples of its period.
    runs = runs.take(np.lexsort((runs.periods, runs.lengths, runs.starts)))
    runs = runs.take(run_start_mask(runs.starts, runs.lengths))
    return runs.take(np.lexsort((runs.periods, runs.starts)))


def find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the sorted, distinct positions of each window's minimum hash, leftmost on ties."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(1, window):
        minima = np.minimum(minima[:-shift], minima[shift:])
    return (minima[run_start_mask(minima)] & _POSITION_MASK).astype(np.int64)


def _doubling_shifts(length: int, target_length: int) -> Iterator[int]:
    """Yield the shifts that grow a span to ``target_length``, at most doubling it per step."""
    while length < target_length:
        shift = min(length, target_length - length)
        yield shift
        length += shift


def _extend_gram_hashes(
    gram_hashes: np.ndarray, length: int, target_length: int
) -> np.ndarray:
    """Hash longer n-grams by combining the hashes of two shorter n-grams that cover each one."""
    for shift in _doubling_shifts(length, target_length):
        gram_hashes = mix64(gram_hashes * GOLDEN_GAMMA + np.roll(gram_hashes, -shift))
    return gram_hashes


def _find_seeds(
    gram_hashes: np.ndarray, band: PeriodBand
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and periods of minimizers whose gap to the next occurrence is in ``band``."""
    minimizers = find_minimizers(gram_hashes, band.window)
    minimizers = minimizers[np.argsort(gram_hashes[minimizers], kind="stable")]
    gaps = np.diff(minimizers)
    is_seed = (
        (np.diff(gram_hashes[minimizers]) == 0)
        & (gaps >= band.shortest)
        & (gaps <= band.longest)
    )
    positions = minimizers[:-1][is_seed]
    periods = gaps[is_seed]
    order = np.lexsort((positions, periods))
    return positions[order], periods[order]


def _extend_seeds(
    symbols: np.ndarray, seeds: np.ndarray, periods: np.ndarray, band: PeriodBand
) -> Runs:
    """Extend each chain of overlapping seeds, once per chain, into the run with that period.

    A run's first and last windows both produce a seed, so its bounds lie within a window of them.
    """
    is_chain_start = run_start_mask(periods)
    is_chain_start[1:] |= np.diff(seeds) > band.longest
    periods = periods[is_chain_start]
    scan_starts = np.maximum(seeds[is_chain_start] - band.window, 0)
    scan_ends = seeds[np.roll(is_chain_start, -1)] + band.longest + band.window
    scan_lengths = np.minimum(scan_ends, len(symbols) - periods) - scan_starts
    positions = spans(scan_starts, scan_lengths)
    lags = np.repeat(periods, scan_lengths)
    starts, match_lengths = _find_true_spans(
        symbols[positions] == symbols[positions + lags],
        lengths_to_offsets(scan_lengths),
    )
    return Runs(positions[starts], match_lengths + lags[starts], lags[starts])


def _find_runs_at_lag(symbols: np.ndarray, lag: int) -> Runs:
    starts, match_lengths = _find_true_spans(
        symbols[:-lag] == symbols[lag:], np.zeros(1, np.int64)
    )
    return Runs(starts, match_lengths + lag, np.full(len(starts), lag))


def _find_true_spans(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of maximal spans of true values, split at ``boundaries``."""
    positions = np.flatnonzero(mask)
    is_span_start = run_start_mask(
        positions - np.arange(len(positions)),
        np.searchsorted(boundaries, positions, "right"),
    )
    start_idx = np.flatnonzero(is_span_start)
    return positions[start_idx], np.diff(start_idx, append=len(positions))
