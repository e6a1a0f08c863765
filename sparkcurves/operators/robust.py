"""Outlier-robust regression splines fitted with Huber loss."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcurves.errors import ConvergenceError
from sparkcurves.functions.columns import typed_literal
from sparkcurves.numerics.normal_equations import (
    ROWS,
    SQUARES,
    SplineFit,
    get_sum_slices,
)
from sparkcurves.operators.curves import MODEL_COLUMNS, Curves, predict_from_arrays
from sparkcurves.operators.designs import assign_pieces, with_fixed_design
from sparkcurves.operators.least_squares import piece_sums

# Huber threshold in residual standard deviations; gives 95% efficiency under normal noise.
HUBER_FACTOR = 1.345

MAX_PASSES = 100
# The fit has converged once a step changes it by less than this fraction of the threshold.
_CONVERGENCE_TOLERANCE = 1e-8
# Damping is the fraction of their weight that outliers keep in the Hessian: 0 is Newton's method,
# and 1 is iteratively reweighted least squares (IRLS), which is slow but never increases the loss.
_FIRST_DAMPING, _MIN_DAMPING = 0.1, 1e-6


def _compute_residual_sums(
    piece_rows: DataFrame,
    breaks: np.ndarray,
    coefficients: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Aggregate residual sums per piece in one pass; index 0 holds inliers and 1 holds outliers."""
    abs_residual = F.abs("y")
    residuals = (
        predict_from_arrays(piece_rows, breaks, coefficients)
        .withColumn("y", F.expr("y - fitted"))
        .withColumns(
            {
                "beyond": abs_residual > threshold,
                "n": threshold / F.greatest(abs_residual, F.lit(threshold)),
                "ss": F.lit(0.0),
            }
        )
    )
    totals = piece_sums(
        residuals, ["beyond"], degree=coefficients.shape[1] - 1
    ).collect()
    sums = np.zeros((2, len(coefficients), len(totals[0].sums)))
    for is_outlier, piece, values in totals:
        sums[int(is_outlier), piece] = values
    return sums


def _compute_huber_loss(sums: np.ndarray, threshold: float) -> float:
    inlier_sums, outlier_sums = sums.sum(axis=1)
    return (
        inlier_sums[SQUARES] / 2
        + outlier_sums[SQUARES]
        - outlier_sums[ROWS] * threshold**2 / 2
    )


def _compute_coefficient_update(
    sums: np.ndarray, breaks: np.ndarray, degree: int, damping: float
) -> np.ndarray:
    """Solve for the damped Newton step from the residual sums."""
    inlier_sums, outlier_sums = sums
    system, (_, x_moment_slice) = inlier_sums + outlier_sums, get_sum_slices(sums)
    system[:, x_moment_slice] = (
        inlier_sums[:, x_moment_slice] + damping * outlier_sums[:, x_moment_slice]
    )
    return SplineFit(breaks, degree, system).coefficients


def refit_with_huber_loss(
    observations: DataFrame, ols_fit: Curves, factor: float = HUBER_FACTOR
) -> Curves:
    """Refit a single least-squares spline with Huber loss, keeping the same knots.

    The threshold is fixed at ``factor`` times the RMSE of ``ols_fit``. Each iteration runs one
    aggregation that produces two rows per piece. Updates use Newton's method, which converges in a
    few passes, and are damped towards IRLS whenever the loss fails to decrease.
    """
    table = ols_fit.table.select(*MODEL_COLUMNS)
    model = ols_fit.table.first()
    if model is None or not model.train_mse:
        return replace(ols_fit, table=table)
    breaks = np.array([model.lo, *model.knots, model.hi])
    threshold = factor * model.train_mse**0.5
    design_rows = with_fixed_design(observations.select("x", "y"), breaks, model.degree)
    piece_rows = assign_pieces(design_rows, max_knots=len(model.knots))
    max_basis_values = np.diff(breaks)[:, None] ** np.arange(model.degree + 1)

    candidate = np.array(model.coefficients)
    best_loss = np.inf
    damping = _FIRST_DAMPING
    for _ in range(MAX_PASSES):
        sums = _compute_residual_sums(piece_rows, breaks, candidate, threshold)
        if _compute_huber_loss(sums, threshold) <= best_loss * (1 + 1e-12):
            best = candidate
            best_sums = sums
            best_loss = _compute_huber_loss(sums, threshold)
            damping = max(damping / 10, _MIN_DAMPING)
        else:
            damping = min(damping * 100, 1.0)
        step = _compute_coefficient_update(best_sums, breaks, model.degree, damping)
        candidate = best + step
        if np.abs(step * max_basis_values).max() <= _CONVERGENCE_TOLERANCE * threshold:
            coefficients = typed_literal(candidate.tolist(), "array<array<double>>")
            return replace(
                ols_fit, table=table.withColumn("coefficients", coefficients)
            )
    raise ConvergenceError(f"the robust fit did not settle in {MAX_PASSES} passes")
