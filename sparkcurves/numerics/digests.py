"""Mergeable goodness-of-fit summaries, computed independently for each block of a penalised fit.

The best fit of a contiguous block of a chain is linear in its two boundary joints. Its residuals r
and its part of the hat matrix H therefore reduce to a few rows, just as its equations do. Without
solving for any coefficient, the summary of a whole curve then gives

* the residual sum of squares r'r, whose derivative with respect to the log penalty is 2 r'Hr, and
* the degrees of freedom tr(H), whose derivative is tr(HH) - tr(H).
"""

from typing import NamedTuple, Self

import numpy as np

from sparkcurves.numerics.chain import (
    JOINT_SIZE,
    LINK_SHAPE,
    back_substitute,
    stack_link_pairs,
    triangularize,
)

_ROWS, _COLUMNS = LINK_SHAPE


class FitStatistics(NamedTuple):
    """Residual sum of squares and degrees of freedom, with their derivatives in the log penalty."""

    rss: float
    rss_slope: float
    df: float
    df_slope: float


class BlockSummary(NamedTuple):
    """The summary of one block, or of several stacked along the first axis.

    ``misfit`` (residuals) and ``echo`` (projected residuals) have the same column layout as
    ``link``. Their sums of squares give, respectively, r'r and the contribution to r'Hr of the
    joints eliminated so far. ``traces`` holds those joints' contributions to tr(H) and tr(HH).
    """

    link: np.ndarray
    misfit: np.ndarray
    echo: np.ndarray
    traces: np.ndarray

    @classmethod
    def of_links(cls, links: np.ndarray, data_equations: np.ndarray) -> Self:
        """Build one summary per link, given the subset of its equations that come from the data."""
        residuals = _compress_to_square(data_equations)
        return cls(
            links, residuals, np.zeros_like(residuals), np.zeros((len(links), 2))
        )

    @classmethod
    def from_rows(cls, rows: np.ndarray) -> Self:
        """Deserialize summaries from rows produced by ``flat``."""
        matrices = rows[:, :-2].reshape(len(rows), -1, _COLUMNS)
        return cls(*np.split(matrices, [_ROWS, _ROWS + _COLUMNS], axis=1), rows[:, -2:])

    def flat(self) -> np.ndarray:
        """Serialize a single summary to a 1-D array."""
        return np.concatenate([field.ravel() for field in self])

    def joined(self) -> Self:
        """Merge the summaries of consecutive blocks into one."""
        summaries = self
        while len(summaries.link) > 1:
            n_paired = len(summaries.link) // 2 * 2
            link, residuals, projected = (
                stack_link_pairs(field[:n_paired]) for field in summaries[:3]
            )
            factor = triangularize(link)
            traces = summaries.traces[:n_paired].reshape(-1, 2, 2)
            residuals, projected, trace_increments = _eliminate_leading_unknowns(
                factor[:, :JOINT_SIZE], residuals, projected
            )
            link = factor[:, JOINT_SIZE : 3 * JOINT_SIZE, JOINT_SIZE:]
            merged = (
                link,
                _compress_to_square(residuals),
                _compress_to_square(projected),
                traces.sum(axis=1) + trace_increments,
            )
            summaries = BlockSummary(
                *(np.r_[new, old[n_paired:]] for new, old in zip(merged, summaries))
            )
        return BlockSummary(*(field[0] for field in summaries))

    def measures(self) -> FitStatistics:
        """Compute the fit statistics, assuming this block is the complete system."""
        residuals, projected, trace_increments = _eliminate_leading_unknowns(
            triangularize(self.link), self.misfit, self.echo
        )
        dof, trace_hh = self.traces + trace_increments
        return FitStatistics(
            _sum_of_squares(residuals),
            2 * _sum_of_squares(projected),
            dof,
            trace_hh - dof,
        )


def _eliminate_leading_unknowns(
    factor: np.ndarray, residuals: np.ndarray, projected: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eliminate the leading unknowns, whose equations are ``factor``, from both residual matrices.

    Returns the updated residuals and projected residuals, and the increments to tr(H) and tr(HH).
    """
    n_eliminated = factor.shape[-2]
    inverse = back_substitute(factor, np.eye(n_eliminated))
    trailing_columns = factor[..., n_eliminated:]
    hat_factor = residuals[..., :n_eliminated] @ inverse
    cross_terms = projected[..., :n_eliminated] @ inverse
    residuals = residuals[..., n_eliminated:] - hat_factor @ trailing_columns
    projected = np.concatenate(
        [
            projected[..., n_eliminated:] - cross_terms @ trailing_columns,
            hat_factor.mT @ residuals,
        ],
        axis=-2,
    )
    traces = _sum_of_squares(hat_factor), _sum_of_squares(
        hat_factor.mT @ hat_factor
    ) + 2 * _sum_of_squares(cross_terms)
    return residuals, projected, np.stack(traces, axis=-1)


def _sum_of_squares(matrices: np.ndarray) -> np.ndarray:
    return np.einsum("...ij,...ij->...", matrices, matrices)


def _compress_to_square(matrices: np.ndarray) -> np.ndarray:
    """Reduce each matrix to a square R factor with the same Gram matrix."""
    n_padding_rows = max(_COLUMNS - matrices.shape[1], 0)
    return np.linalg.qr(
        np.pad(matrices, [(0, 0), (0, n_padding_rows), (0, 0)]), mode="r"
    )
