"""Knots, grids, polynomial features and polynomial evaluation."""

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkcurves.functions.columns import ColumnOrName, as_column

# Up to this many knots, an unrolled linear scan is faster than a binary search.
_MAX_UNROLLED_KNOTS = 16
# These steps cover far more knots than any single model (one model table row) can be fitted with.
_BINARY_SEARCH_STEPS = tuple(2**power for power in reversed(range(16)))


def uniform_knots(lo: str, hi: str, count: str) -> Column:
    """Return an array of ``count`` evenly spaced interior knots in ``[lo, hi]``; empty for 0."""
    knot_expr = f"{lo} + (i + 1) * ({hi} - {lo}) / ({count} + 1)"
    return F.expr(f"transform(array_repeat(0, {count}), (zero, i) -> {knot_expr})")


def interval_index(x: str, knots: str, max_knots: int | None = None) -> Column:
    """Count the ascending ``knots`` at or below ``x``; a small ``max_knots`` makes this faster."""
    if max_knots is None or max_knots > _MAX_UNROLLED_KNOTS:
        search_step = f"(found, step) -> IF(get({knots}, found + step - 1) <= {x}, found + step, found)"
        return F.expr(f"aggregate(array{_BINARY_SEARCH_STEPS}, 0, {search_step})")
    indicators = [
        f"IF(get({knots}, {index}) <= {x}, 1, 0)" for index in range(max_knots)
    ]
    return F.expr(" + ".join(indicators) or "0")


def grid_point(
    lo: ColumnOrName, hi: ColumnOrName, index: ColumnOrName, size: int
) -> Column:
    """Return point ``index`` of a uniform ``size``-point grid with exact endpoints ``lo, hi``."""
    lo = as_column(lo)
    hi = as_column(hi)
    index = as_column(index)
    return F.when(index == size - 1, hi).otherwise(
        lo + index * ((hi - lo) / (size - 1))
    )


def polynomial_basis(x: ColumnOrName, degree: int) -> list[Column]:
    """Return the features ``1, x, ..., x^degree``, as doubles to avoid integer overflow."""
    x = as_column(x)
    features = [F.lit(1.0)]
    for _ in range(degree):
        features.append(features[-1] * x)
    return features


def truncated_powers(
    x: ColumnOrName, knots: Sequence[Column], degree: int = 3
) -> list[Column]:
    """Return the truncated power basis of a spline.

    This is ``polynomial_basis`` plus one feature per knot: ``(x - knot)^degree`` where
    ``x >= knot``, and 0 otherwise.
    """
    x = as_column(x)
    hinges = [
        F.when(x < knot, 0.0).otherwise(polynomial_basis(x - knot, degree)[-1])
        for knot in knots
    ]
    return polynomial_basis(x, degree) + hinges


def evaluate_polynomial(coefficients: str, offset: str, degree: int) -> Column:
    """Evaluate a polynomial at ``offset`` by Horner's rule, with coefficients in ascending order.

    Missing higher-order coefficients default to 0, so curves of different degrees can share a
    column.
    """
    horner_expr = "0D"
    for power in range(degree, 0, -1):
        horner_expr = (
            f"nvl(get({coefficients}, {power}), 0D) + {offset} * ({horner_expr})"
        )
    return F.expr(f"get({coefficients}, 0) + {offset} * ({horner_expr})")


def to_standard_basis(coefficients: str, origin: str, degree: int) -> list[Column]:
    """Convert an array of coefficients from powers of ``x - origin`` to powers of ``x``."""

    def compute_coefficient(power: int) -> Column:
        terms = [
            f"{comb(k, power)} * {coefficients}[{k}] * pow(-{origin}, {k - power})"
            for k in range(power, degree + 1)
        ]
        return F.expr(" + ".join(terms))

    return [compute_coefficient(power) for power in range(degree + 1)]
