"""Linear and quadratic least-squares fits in a single aggregation.

The fits are computed in closed form from Spark's central moment aggregates, so unlike splines they
need neither a first pass to find the range nor a Python task. They also support streaming input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.basis import evaluate_polynomial, to_standard_basis
from sparkcurves.functions.numeric import is_finite
from sparkcurves.operators.joins import explode_values
from sparkcurves.operators.keys import grouped

# With z the standardised x, the terms 1, z and z^2 - skew * z - 1 are uncorrelated. Each has its
# own coefficient (mean_y, slope and bend) and explains a separate part of the variance.
_SOLUTION_EXPRS = (
    "excess + 2 - skew * skew AS bend_variance",
    "try_divide(linear_cov, sd) AS slope",
    "try_divide(try_divide(square_cov, sd * sd) - skew * slope, bend_variance) AS full_bend",
    "CASE WHEN degree = 1 THEN 0 * slope WHEN has_third_value THEN full_bend END AS bend",
    "var_y - slope * slope - bend * bend * bend_variance AS unexplained",
    "array(mean_y - bend, try_divide(slope - bend * skew, sd), try_divide(bend, sd * sd)) AS terms",
)


def _has_three_distinct_values() -> Column:
    """Return an aggregate that checks whether x has at least three distinct values.

    It uses constant state instead of a distinct count. With only two values, the bitwise OR and
    AND of all hashes equal those of the minimum and maximum. A third value is missed only if it
    changes neither result in any of 128 bits, which has a probability of 1e-16.
    """

    def detect_third_value(salt: Column) -> Column:
        row_hash, min_x_hash, max_x_hash = (
            F.xxhash64(salt, x) for x in ("x", F.min("x"), F.max("x"))
        )
        or_differs = F.bit_or(row_hash) != min_x_hash.bitwiseOR(max_x_hash)
        return or_differs | (F.bit_and(row_hash) != min_x_hash.bitwiseAND(max_x_hash))

    return detect_third_value(F.lit(1)) | detect_third_value(F.lit(2))


@grouped
def fit_quadratics(
    observations: DataFrame,
    by: Sequence[str] = (),
    degrees: Sequence[int] = (2,),
    origin: float = 0.0,
) -> DataFrame:
    """Fit a polynomial per group and ``degree`` (1 or 2), returning one row for each.

    Rows include ``n``, ``lo``, ``hi`` and ``train_mse``. ``c0`` to ``c2`` are the coefficients in
    powers of x, and the ``terms`` array holds those in powers of ``x - mean_x``. The coefficients
    and the error are null for groups with fewer than ``degree + 1`` distinct x. If x is millions of
    standard deviations from 0, pass any typical x as ``origin`` to preserve precision.
    """
    shifted_x = F.col("x") - origin
    linear_cov = F.covar_pop("x", "y")
    square_cov = (
        F.covar_pop(shifted_x * shifted_x, "y") - F.avg(shifted_x) * linear_cov * 2
    )
    moments = observations.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        (F.avg(shifted_x) + origin).alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.var_pop("y").alias("var_y"),
        F.when(F.min("x") < F.max("x"), F.stddev_pop(shifted_x)).alias("sd"),
        F.skewness(shifted_x).alias("skew"),
        F.kurtosis(shifted_x).alias("excess"),
        linear_cov.alias("linear_cov"),
        square_cov.alias("square_cov"),
        _has_three_distinct_values().alias("has_third_value"),
    )
    coefficients = [
        term.alias(f"c{power}")
        for power, term in enumerate(to_standard_basis("terms", "mean_x", 2))
    ]
    train_mse = F.expr("IF(unexplained < 0, 0D, unexplained) AS train_mse")
    fits = explode_values(moments, "degree", degrees).selectExpr("*", *_SOLUTION_EXPRS)
    return fits.select(
        *by, "degree", "n", "lo", "hi", "mean_x", "terms", *coefficients, train_mse
    )


def evaluate_quadratic(fit_col: str, x_col: str) -> Column:
    """Evaluate a fit struct (``mean_x``, ``terms``) at ``x_col``; null if x is not finite."""
    return F.when(
        is_finite(x_col),
        evaluate_polynomial(f"{fit_col}.terms", f"({x_col} - {fit_col}.mean_x)", 2),
    )
