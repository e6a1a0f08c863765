"""Least-squares system of a cubic smoothing spline for one block of points."""

import math
from dataclasses import dataclass
from typing import Literal, NamedTuple, Self

import numpy as np

from sparkcurves.numerics import bspline
from sparkcurves.numerics.chain import JOINT_SIZE, LINK_SHAPE, Chain, triangularize
from sparkcurves.numerics.digests import BlockSummary
from sparkcurves.numerics.normal_equations import build_piece_equations
from sparkcurves.numerics.penalty_search import PenaltySearch

# Overlapping points needed on each side of a block so that its knots match those of the full curve.
HALO_BEFORE = JOINT_SIZE
HALO_AFTER = 2 * JOINT_SIZE


class Segment(NamedTuple):
    """Consecutive polynomial pieces of a fitted curve."""

    breaks: np.ndarray
    coefficients: list[list[float]]
    penalty: float | None


@dataclass(frozen=True)
class SmoothingRule:
    """Roughness penalty type and target statistic; with no statistic, the target is the penalty."""

    roughness: Literal["jumps", "curvature"] | None
    statistic: Literal["rss", "df"] | None

    @property
    def knotless(self) -> int:
        """Number of points at each end that are not used as knots."""
        return 2 if self.roughness == "jumps" else 1

    def begin(
        self,
        target: float,
        n_points: int,
        x_span: float,
        weight: float,
        cubic_rss: float,
    ) -> PenaltySearch:
        """Initialize the penalty search. ``cubic_rss`` is the RSS of a cubic polynomial fit.

        The initial guess is the penalty appropriate for white noise at evenly spaced points.
        """
        if self.statistic is None:
            return PenaltySearch.settled(np.log(target))
        if self.statistic == "rss":
            power, ceiling = 6, cubic_rss
            guess = -6 * np.log(n_points) - 8 * np.log(np.pi * (1 - target / ceiling))
        else:
            # Search on the degrees of freedom lost, since that increases with the penalty.
            guess = np.log(weight / 64) - 4 * np.log(target - 1)
            power = 3
            target = n_points - target
            ceiling = n_points - 2
        log_scale = power * np.log(x_span)
        bounds = log_scale - 30 * power, log_scale + 2 * np.log(weight) + 10
        return PenaltySearch.begin(log_scale + guess, *bounds, target, ceiling)

    def advance(self, search: PenaltySearch, summary: BlockSummary) -> PenaltySearch:
        """Return the next search state, given the full curve's summary at the current penalty."""
        rss, rss_slope, df, df_slope = summary.measures()
        if self.statistic == "rss":
            return search.advanced(rss, rss_slope)
        return search.advanced(np.maximum(search.ceiling + 2 - df, 0), -df_slope)


def _build_roughness_rows(
    rule: SmoothingRule, power_form: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Build penalty rows ``[piece, row, function]`` whose sum of squares is the roughness."""
    if rule.roughness is None:
        return np.zeros((len(power_form), 1, 4))
    if rule.roughness == "jumps":
        rows = np.zeros((len(power_form), 1, 5))
        rows[:-1, 0, 1:] += 6 * power_form[1:, :, 3]
        rows[:-1, 0, :4] -= 6 * power_form[:-1, :, 3]
        return rows
    # The second derivative is linear, so two Gauss points integrate its square exactly.
    offsets = widths[:, None] * (0.5 + np.array([-0.5, 0.5]) / np.sqrt(3))
    second_deriv = (
        2 * power_form[:, None, :, 2]
        + 6 * power_form[:, None, :, 3] * offsets[..., None]
    )
    return second_deriv * np.sqrt(widths / 2)[:, None, None]


def _group_equations_by_link(
    first_col: np.ndarray, rows: np.ndarray, targets: np.ndarray, n_links: int
) -> np.ndarray:
    """Group equations by link. They must be sorted by ``first_col``, their first unknown's index."""
    link = np.minimum(first_col // JOINT_SIZE, n_links - 1)
    row_in_link = np.arange(len(link)) - np.searchsorted(link, link)
    by_link = np.zeros((n_links, row_in_link.max(initial=-1) + 1, LINK_SHAPE[1]))
    columns = (first_col - JOINT_SIZE * link)[:, None] + np.arange(rows.shape[1])
    by_link[link[:, None], row_in_link[:, None], columns] = rows
    by_link[link, row_in_link, -1] = targets
    return by_link


class PieceEquations(NamedTuple):
    """Equations sorted by ``piece``, each over the four basis functions of that piece."""

    piece: np.ndarray
    rows: np.ndarray
    targets: np.ndarray


class SplineBlock:
    """Penalized least-squares system for the slice of spline pieces that one block owns."""

    @classmethod
    def of_points(
        cls, rule: SmoothingRule, points: np.ndarray, owned: slice = slice(0, None)
    ) -> Self:
        """Build a smoothing spline block from sorted, distinct points ``[x, weight, y]``."""
        x, weights, y = points.T
        breaks = np.r_[x[0], x[rule.knotless : -rule.knotless], x[-1]]
        piece, basis_values = bspline.evaluate_basis(breaks, 3, x)
        equations = PieceEquations(
            piece, basis_values * np.sqrt(weights)[:, None], y * np.sqrt(weights)
        )
        return cls(rule, breaks, equations, owned)

    @classmethod
    def of_sums(
        cls, rule: SmoothingRule, breaks_and_sums: np.ndarray, owned: slice
    ) -> Self:
        """Build a block from sorted rows of a piece's left break and its sufficient statistics."""
        breaks = breaks_and_sums[:, 0]
        rows, targets = build_piece_equations(breaks, breaks_and_sums[:-1, 1:])
        piece = np.repeat(np.arange(len(rows)), rows.shape[1])
        return cls(
            rule, breaks, PieceEquations(piece, np.vstack(rows), targets.ravel()), owned
        )

    def __init__(
        self,
        rule: SmoothingRule,
        breaks: np.ndarray,
        equations: PieceEquations,
        owned: slice,
    ):
        power_form = bspline.compute_power_form(breaks, 3)
        n_pieces = len(power_form)
        n_links = math.ceil(len(power_form) / JOINT_SIZE)

        data_eqs = _group_equations_by_link(*equations, n_links)
        rows = _build_roughness_rows(rule, power_form, np.diff(breaks))
        first_col = np.repeat(np.arange(n_pieces), rows.shape[1])
        penalty_eqs = _group_equations_by_link(
            first_col,
            rows.reshape(len(first_col), -1),
            np.zeros(len(first_col)),
            n_links,
        )
        # The last joint may have unused unknowns; constrain them to zero.
        unused = np.arange(n_pieces + 3, JOINT_SIZE * (n_links + 1))
        constraints = _group_equations_by_link(
            unused, np.ones((len(unused), 1)), np.zeros(len(unused)), n_links
        )

        start, stop, _ = owned.indices(n_pieces)
        owned_links = slice(start // JOINT_SIZE, math.ceil(stop / JOINT_SIZE))
        self._rule = rule
        self._breaks = breaks[start : stop + 1]
        self._form = power_form[start:stop]
        self._is_first = start == 0
        self._is_last = stop == n_pieces
        self._data = data_eqs[owned_links]
        self._rough = penalty_eqs[owned_links]
        self._pins = constraints[owned_links]

    def links(self, log_penalty: float) -> np.ndarray:
        """Return the triangularized equations of each link for the given penalty."""
        penalty_eqs = self._rough * np.exp(log_penalty / 2)
        rows = np.concatenate(
            [self._data, self._pins, penalty_eqs, np.zeros_like(penalty_eqs[:, :1])],
            axis=1,
        )
        return triangularize(rows)[:, : LINK_SHAPE[0]]

    def digest(self, log_penalty: float) -> BlockSummary:
        """Compute the block summary for the given penalty."""
        return BlockSummary.of_links(self.links(log_penalty), self._data).joined()

    def segment(
        self, log_penalty: float, boundary: np.ndarray | None = None
    ) -> Segment:
        """Solve for the block's pieces, given ``boundary`` conditions from the rest of the curve.

        Linear extrapolation is represented by zero-width pieces.
        """
        chain = Chain(self.links(log_penalty))
        solution = chain.estimates(
            chain.free_ends() if boundary is None else boundary[:, None]
        )[..., 0]
        weights = np.r_[solution[:, :JOINT_SIZE].ravel(), solution[-1, JOINT_SIZE:]][
            : len(self._form) + 3
        ]
        breaks = self._breaks
        pieces = bspline.combine_basis(self._form, weights)
        if self._rule.roughness == "curvature" and self._is_first:
            breaks = np.r_[breaks[0], breaks]
            pieces = np.vstack([[*pieces[0, :2], 0, 0], pieces])
        if self._rule.roughness == "curvature" and self._is_last:
            last_piece = np.polynomial.Polynomial(pieces[-1])
            width = breaks[-1] - breaks[-2]
            tangent = [last_piece(width), last_piece.deriv()(width), 0, 0]
            breaks = np.r_[breaks, breaks[-1]]
            pieces = np.vstack([pieces, tangent])
        return Segment(breaks, pieces.tolist(), float(np.exp(log_penalty)))
