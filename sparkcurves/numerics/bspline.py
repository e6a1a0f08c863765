"""B-splines in piecewise polynomial form (de Boor, *A Practical Guide to Splines*).

``breaks`` lists the lower bound, the interior knots and the upper bound. Piece ``p`` lies between
breaks ``p`` and ``p + 1``, where only the basis functions ``p`` to ``p + degree`` are nonzero.
"""

from collections.abc import Sequence
from math import factorial

import numpy as np


def _get_knot_windows(breaks: np.ndarray, degree: int) -> np.ndarray:
    """Return the ``2 * degree`` local knots of each piece, repeating boundary knots as needed."""
    n_pieces = breaks.shape[-1] - 1
    index = np.arange(n_pieces)[:, None] + np.arange(1 - degree, degree + 1)
    return breaks[..., np.clip(index, 0, n_pieces)]


def _evaluate_blossom(
    knot_windows: np.ndarray, arguments: Sequence[np.ndarray | None]
) -> np.ndarray:
    """Run the Cox-de Boor recurrence with one argument per level; ``None`` takes a derivative."""
    degree = len(arguments)
    values = np.ones((*knot_windows.shape[:-1], 1))
    for level, x in enumerate(arguments, start=1):
        left = knot_windows[..., degree - level : degree]
        right = knot_windows[..., degree : degree + level]
        scaled = values / (right - left)
        values = np.zeros((*scaled.shape[:-1], level + 1))
        values[..., :-1] += scaled * (-level if x is None else right - x[..., None])
        values[..., 1:] += scaled * (level if x is None else x[..., None] - left)
    return values


def evaluate_basis(
    breaks: np.ndarray, degree: int, x: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's piece index and basis function values, extrapolating the end pieces."""
    piece = np.searchsorted(breaks[1:-1], x, side="right")
    return piece, _evaluate_blossom(
        _get_knot_windows(breaks, degree)[piece], [x] * degree
    )


def compute_power_form(breaks: np.ndarray, degree: int) -> np.ndarray:
    """Return coefficients ``[..., piece, function, power]`` in powers of ``x - piece_start``."""
    knot_windows = _get_knot_windows(breaks, degree)
    left = breaks[..., :-1]
    terms = [
        _evaluate_blossom(knot_windows, [left] * (degree - power) + [None] * power)
        / factorial(power)
        for power in range(degree + 1)
    ]
    return np.stack(terms, axis=-1)


def compute_bernstein_form(breaks: np.ndarray, degree: int) -> np.ndarray:
    """Return the Bezier control values ``[..., piece, function, index]``, all non-negative."""
    knot_windows = _get_knot_windows(breaks, degree)
    left = breaks[..., :-1]
    right = breaks[..., 1:]
    terms = [
        _evaluate_blossom(knot_windows, [left] * (degree - j) + [right] * j)
        for j in range(degree + 1)
    ]
    return np.stack(terms, axis=-1)


def combine_basis(basis: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return per-piece coefficients of the weighted sum of a power- or Bernstein-form basis."""
    active_weights = np.lib.stride_tricks.sliding_window_view(
        weights, basis.shape[-2], axis=-1
    )
    return (active_weights[..., None, :] @ basis)[..., 0, :]
