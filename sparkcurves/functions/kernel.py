"""Smoothing kernels and Silverman's rule-of-thumb bandwidth."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from numpy.polynomial import Polynomial
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkcurves.functions.columns import ColumnOrName, as_column
from sparkcurves.functions.expansions import (
    Expansion,
    GaussianSeries,
    PolynomialMoments,
    Values,
)
from sparkcurves.functions.numeric import weighted_mean

# Neighbours with a Gaussian weight at or below this threshold are ignored.
MIN_WEIGHT = 1e-10
# Silverman's rule: bandwidth = factor * stddev * count ^ exponent.
SILVERMAN_FACTOR = 1.06
SILVERMAN_EXPONENT = -0.2

# Distance, in bandwidths, at which the Gaussian weight equals MIN_WEIGHT.
GAUSSIAN_CUTOFF = math.sqrt(-2 * math.log(MIN_WEIGHT))
# Maximum relative error of a Gaussian weight computed by series expansion.
SERIES_TOLERANCE = 1e-10


def scaled_distance(
    x: ColumnOrName, centre: ColumnOrName, bandwidth: ColumnOrName
) -> Column:
    """Return the signed distance ``(x - centre) / bandwidth``, or null if the bandwidth is 0."""
    return F.try_divide(as_column(x) - as_column(centre), bandwidth)


def gaussian_weight(distance: Column) -> Column:
    """Return the unnormalised Gaussian weight at a ``scaled_distance``."""
    return F.exp(distance * distance * -0.5)


@dataclass(frozen=True)
class Kernel:
    """A smoothing kernel, defined by a non-negative function of the absolute ``scaled_distance``.

    Attributes:
        name: The kernel's label in results.
        profile: Maps a column of absolute distances within the support to weights.
        reach: The support radius, beyond which the weight is 0.
        is_closed: Whether the support includes its boundary.
        expansion: A moment expansion of the weights, which allows samples to be pre-aggregated
            before weighting. Without one, each sample is weighted individually.
        rule_factor: The multiplier that converts a Gaussian bandwidth to the equivalent bandwidth
            for this kernel.
    """

    name: str
    profile: Callable[[Column], Column]
    reach: float = 1.0
    is_closed: bool = False
    expansion: Expansion | None = None
    rule_factor: float = 1.0

    @classmethod
    def polynomial(cls, name: str, coefficients: Sequence[float]) -> Self:
        """Build a polynomial kernel from coefficients in ascending powers of the distance.

        The polynomial must be positive within one bandwidth.
        """
        poly = Polynomial(coefficients)
        expansion = PolynomialMoments(tuple(poly(Polynomial([1, -1])).coef.tolist()))
        roughness = (poly**2).integ()(1)
        second_moment = (poly * Polynomial([0, 0, 1])).integ()(1)
        return cls(
            name,
            lambda abs_distance: F.lit(expansion.weighted(abs_distance, [1.0])),
            is_closed=expansion.coefficients[0] > 0,
            expansion=expansion,
            rule_factor=float(math.sqrt(math.pi) * roughness / second_moment**2)
            ** -SILVERMAN_EXPONENT,
        )

    def covers(self, abs_distance: Values) -> Values:
        """Return whether an absolute distance is within the kernel's support."""
        return (
            abs_distance <= self.reach if self.is_closed else abs_distance < self.reach
        )

    def weight(self, distance: Column) -> Column:
        """Return the weight at a ``scaled_distance``, or 0 if the distance is null."""
        return F.when(
            self.covers(F.abs(distance)), self.profile(F.abs(distance))
        ).otherwise(0.0)

    def expanded(self) -> Self:
        """Return this kernel with an expansion; the plain Gaussian uses the default tolerance."""
        if self == GAUSSIAN:
            return gaussian_series()
        if self.expansion is None:
            raise ValueError(
                f"the kernel {self.name!r} has no expansion, and works on grids only"
            )
        return self


GAUSSIAN = Kernel("gaussian", gaussian_weight, GAUSSIAN_CUTOFF)

# Standard kernels by name. The compact ones are 1, 1 - u, powers of 1 - u^2, and (1 - u^3)^3.
KERNELS = {
    kernel.name: kernel
    for kernel in (
        GAUSSIAN,
        Kernel.polynomial("uniform", [1]),
        Kernel.polynomial("triangular", [1, -1]),
        Kernel.polynomial("epanechnikov", [1, 0, -1]),
        Kernel.polynomial("biweight", [1, 0, -2, 0, 1]),
        Kernel.polynomial("triweight", [1, 0, -3, 0, 3, 0, -1]),
        Kernel.polynomial("tricube", [1, 0, 0, -3, 0, 0, 3, 0, 0, -1]),
    )
}


def gaussian_series(tolerance: float = SERIES_TOLERANCE) -> Kernel:
    """Return a series-expanded Gaussian kernel with weights accurate to relative ``tolerance``."""
    if not 0 < tolerance < 0.5:
        raise ValueError(f"the tolerance must lie between 0 and 0.5, not {tolerance}")
    return replace(GAUSSIAN, expansion=GaussianSeries(GAUSSIAN_CUTOFF, tolerance))


def population_stddev(x: str, count: str | None = None) -> Column:
    """Aggregate: the population standard deviation of ``x``, with frequency weights ``count``.

    The weighted variance uses Spark's online covariances, which stay numerically stable far from
    the origin, unlike a sum of squares. A constant column returns exactly 0.
    """
    if count is None:
        variance = F.var_pop(x)
    else:
        covariance = F.covar_pop(F.col(count) * F.col(x), x)
        variance = F.abs(
            covariance - weighted_mean(x, count) * F.covar_pop(count, x)
        ) / F.avg(count)
    return F.when(F.min(x) == F.max(x), 0.0).otherwise(F.sqrt(variance))


def silverman(x: str, count: str | None = None) -> Column:
    """Aggregate: Silverman's bandwidth for ``x``, with frequency weights ``count``."""
    sample_size = F.count(x) if count is None else F.sum(count)
    return (
        population_stddev(x, count)
        * SILVERMAN_FACTOR
        * F.pow(sample_size, SILVERMAN_EXPONENT)
    )
