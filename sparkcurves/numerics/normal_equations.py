"""Least-squares spline fitting from per-piece sufficient statistics aggregated by Spark.

With ``t`` a row's relative position in its piece, ``s = 1 - t``, ``n`` its weight and ``D`` the
highest degree to be fitted, the last axis of ``sums`` holds, in this order:

* the row count, the sum of ``n`` and the sum of ``n y^2``;
* the sums of ``n y t^j s^(D - j)`` for ``j = 0..D``;
* the sums of ``n t^j s^(2D - j)`` for ``j = 0..2D``.

The Gram matrix is built from the last group without any subtraction. All its entries therefore have
full relative precision, which makes the rank test for a unique fit reliable. A spline in the null
space of the design matrix is zero on every piece with more distinct x values than its degree, so
the test depends only on the sparse pieces. If rows with equal x are pre-aggregated, the sums of
those pieces have only a few terms, and one fixed tolerance holds for any number of observations.
"""

from math import comb
from typing import NamedTuple

import numpy as np

from sparkcurves.numerics import bspline

ROWS, WEIGHT, SQUARES = range(3)
# For a Gram matrix with unit diagonal, eigenvalues below this are treated as rounding error.
_RANK_TOLERANCE = 256 * np.finfo(float).eps
# A fit is treated as exact if its error is below this fraction of the response's sum of squares.
_EXACT_FIT_TOLERANCE = 1e-13


class CurvaturePenalty(NamedTuple):
    """``weight`` times the integral of the squared second derivative from ``start`` to ``end``."""

    weight: float
    start: float
    end: float


def get_sum_slices(sums: np.ndarray) -> tuple[slice, slice]:
    """Return the slices of the last axis that hold the response sums and the position sums."""
    max_degree = (sums.shape[-1] - 5) // 3
    return slice(3, max_degree + 4), slice(max_degree + 4, None)


def _zero_overflowed_matrices(matrices: np.ndarray) -> np.ndarray:
    """Zero out matrices with non-finite entries, so that only their fits become undetermined."""
    return np.where(
        np.isfinite(matrices).all(axis=(-2, -1), keepdims=True), matrices, 0.0
    )


def pseudo_inverse(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pseudo-inverses of Gram matrices and a mask of those with full rank."""
    gram = _zero_overflowed_matrices(gram)
    diagonal = np.einsum("...ii->...i", gram)
    scale = 1 / np.sqrt(np.where(diagonal > 0, diagonal, np.inf))
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram * scale[..., :, None] * scale[..., None, :]
    )
    is_nonzero = eigenvalues > _RANK_TOLERANCE
    inverse_factor = (
        scale[..., :, None]
        * eigenvectors
        / np.sqrt(np.where(is_nonzero, eigenvalues, np.inf))[..., None, :]
    )
    return inverse_factor @ inverse_factor.mT, is_nonzero.all(axis=-1)


def _assemble_banded_matrix(blocks: np.ndarray) -> np.ndarray:
    """Sum per-piece blocks into a banded matrix, offsetting each by one along the diagonal."""
    *batch_shape, n_pieces, block_size, _ = blocks.shape
    matrix = np.zeros(
        (*batch_shape, n_pieces + block_size - 1, n_pieces + block_size - 1)
    )
    for piece in range(n_pieces):
        matrix[..., piece : piece + block_size, piece : piece + block_size] += blocks[
            ..., piece, :, :
        ]
    return matrix


def _compute_curvature_blocks(
    power_form: np.ndarray, breaks: np.ndarray, penalty: CurvaturePenalty
) -> np.ndarray:
    """Return per-piece weighted integrals of products of basis function second derivatives."""
    power = np.arange(2, power_form.shape[-1])
    second_derivative = power_form[..., 2:] * power * (power - 1)
    exponent = power[:, None] + power - 3
    limits = np.clip(breaks, penalty.start, penalty.end)[..., None, None]
    left = breaks[..., :-1, None, None]
    lower = limits[..., :-1, :, :] - left
    upper = limits[..., 1:, :, :] - left
    return (
        penalty.weight
        * second_derivative
        @ ((upper**exponent - lower**exponent) / exponent)
        @ second_derivative.mT
    )


def _build_moment_matrix(sums: np.ndarray) -> np.ndarray:
    """Return the per-piece sums of the pairwise products of the terms ``t^j s^(D - j)``."""
    position_sums = sums[..., get_sum_slices(sums)[1]]
    index = np.arange(position_sums.shape[-1] // 2 + 1)
    return position_sums[..., index[:, None] + index]


def _express_in_moment_basis(
    breaks: np.ndarray, degree: int, n_terms: int
) -> np.ndarray:
    """Express the basis in the terms ``t^j s^(D - j)``, elevating its degree via ``t + s = 1``."""
    elevation_matrix = np.zeros((degree + 1, n_terms))
    for j, k in np.ndindex(degree + 1, n_terms - degree):
        elevation_matrix[j, j + k] = comb(degree, j) * comb(n_terms - 1 - degree, k)
    return bspline.compute_bernstein_form(breaks, degree) @ elevation_matrix


class SplineFit:
    """Splines that minimise the squared error plus an optional ``penalty``.

    Where ``unique`` is false, the system is rank-deficient and the fit is one of many minimisers.
    """

    def __init__(
        self,
        breaks: np.ndarray,
        degree: int,
        sums: np.ndarray,
        penalty: CurvaturePenalty | None = None,
    ):
        # A zero-width range contains a single x, so any distinct breaks can be substituted.
        is_degenerate = (np.diff(breaks) <= 0).any(axis=-1, keepdims=True)
        breaks = np.where(is_degenerate, np.arange(breaks.shape[-1]), breaks)
        sums = _zero_overflowed_matrices(sums)

        response_sums = sums[..., get_sum_slices(sums)[0]]
        basis = _express_in_moment_basis(breaks, degree, response_sums.shape[-1])
        self._power_form = bspline.compute_power_form(breaks, degree)
        blocks = basis @ _build_moment_matrix(sums) @ basis.mT
        if penalty:
            blocks += _compute_curvature_blocks(self._power_form, breaks, penalty)
        rhs = _assemble_banded_matrix(
            basis @ response_sums[..., None] * np.eye(degree + 1)
        ).sum(axis=-1)

        self._inverse, self.unique = pseudo_inverse(_assemble_banded_matrix(blocks))
        weights = (self._inverse @ rhs[..., None])[..., 0]
        self._terms = bspline.combine_basis(basis, weights)
        self.coefficients = bspline.combine_basis(self._power_form, weights)

    def piece_errors(self, sums: np.ndarray) -> np.ndarray:
        """Return the squared error per piece for the rows aggregated in ``sums``."""
        fitted_sums = (_build_moment_matrix(sums) @ self._terms[..., None])[..., 0]
        cross_terms = fitted_sums - 2 * sums[..., get_sum_slices(sums)[0]]
        return sums[..., SQUARES] + (self._terms * cross_terms).sum(axis=-1)

    def squared_error(self, sums: np.ndarray) -> np.ndarray:
        """Return the total squared error for the rows aggregated in ``sums``; 0 if exact."""
        error = self.piece_errors(sums).sum(axis=-1)
        return np.where(
            error < _EXACT_FIT_TOLERANCE * sums[..., SQUARES].sum(axis=-1), 0.0, error
        )

    def leverage(self) -> np.ndarray:
        """Return the per-piece polynomial coefficients of the leverage of one observation at x."""
        n_pieces, order = self._power_form.shape[-3:-1]
        active_indices = np.arange(n_pieces)[:, None] + np.arange(order)
        covariance = self._inverse[
            ..., active_indices[:, :, None], active_indices[:, None, :]
        ]
        products = self._power_form.mT @ covariance @ self._power_form
        coefficients = np.zeros((*products.shape[:-2], 2 * order - 1))
        for power in range(order):
            coefficients[..., power : power + order] += products[..., power, :]
        return coefficients


def merge_pieces(
    breaks: np.ndarray, sums: np.ndarray, break_indices: np.ndarray
) -> np.ndarray:
    """Roll up ``sums`` to the pieces between ``breaks[break_indices]`` without rescanning rows."""
    coarse_piece = (
        np.searchsorted(break_indices, np.arange(len(sums)), side="right") - 1
    )
    left = breaks[break_indices][coarse_piece]
    width = np.diff(breaks[break_indices])[coarse_piece]
    start = ((breaks[:-1] - left) / width)[:, None]
    end = ((breaks[1:] - left) / width)[:, None]
    rebased_sums = sums.copy()
    for sum_slice in get_sum_slices(sums):
        n_terms = sums[:, sum_slice].shape[1]
        terms = sums[:, None, sum_slice]
        for step in range(n_terms - 1):
            has_t_factor = np.arange(n_terms) > step
            s_weight = np.where(has_t_factor, start, 1 - start)
            t_weight = np.where(has_t_factor, end, 1 - end)
            terms = (
                s_weight[..., None] * terms[..., :-1]
                + t_weight[..., None] * terms[..., 1:]
            )
        rebased_sums[:, sum_slice] = terms[..., 0]
    return np.add.reduceat(rebased_sums, break_indices[:-1])


def build_piece_equations(
    breaks: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build four equations per cubic piece with the same least-squares solution as all its rows.

    Returns the design rows ``[piece, equation, function]`` and the targets ``[piece, equation]``.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        _build_moment_matrix(_zero_overflowed_matrices(sums))
    )
    is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues[:, -1:]
    singular_values = np.sqrt(np.where(is_nonzero, eigenvalues, 0.0))
    design_rows = (
        singular_values[..., None]
        * (_express_in_moment_basis(breaks, 3, 4) @ eigenvectors).mT
    )
    projected = (sums[:, None, get_sum_slices(sums)[0]] @ eigenvectors)[:, 0]
    return design_rows, projected / np.where(is_nonzero, singular_values, np.inf)
