"""Chebyshev compression of dense bins on the x axis, which keeps kernel smoothing linear-time.

A *bin* (indexed by the ``stretch`` column) is two bandwidths wide. Over such a short interval the
kernel and the resulting fit are well approximated by polynomials, so a few Chebyshev nodes can
replace any number of cells or points (Fong and Darve, *The black-box fast multipole method*, 2009).
This is applied to both inputs and outputs:

* the cells of a dense bin are replaced by *proxies* at the nodes, weighted to reproduce any kernel
  sum to about 1e-10 of the bin's weight;
* the fit is computed only at the nodes and interpolated for the points between them.

*Sources* are rows with a position ``at``, an observation count ``mass``, a response sum ``total``,
and the group's bandwidth ``h``. Three more columns are non-zero only for proxies: ``proxied``, the
actual mass that a proxy represents; ``radius``, half the span of its cells in bandwidths; and
``blur``, an error bound relative to the smallest kernel weight, which decreases rapidly as the
radius shrinks.
"""

from collections.abc import Sequence

import numpy as np
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.basis import evaluate_polynomial
from sparkcurves.functions.columns import typed_literal
from sparkcurves.functions.numeric import monomial
from sparkcurves.operators.joins import attach

# Bin width in bandwidths, and the number of Chebyshev nodes per bin.
BIN_WIDTH = 2.0
NUM_NODES = 16

_NODE_POSITIONS = chebyshev.chebpts1(NUM_NODES)
# Maps values at the nodes to the coefficients of their interpolating polynomial ...
_VALUES_TO_POWER_COEFFS = np.linalg.inv(np.vander(_NODE_POSITIONS, increasing=True))
# ... and to its last two Chebyshev coefficients, which bound the truncation error.
_VALUES_TO_TAIL_COEFFS = np.linalg.inv(
    chebyshev.chebvander(_NODE_POSITIONS, NUM_NODES - 1)
)[-2:]

# Maximum distance from a cell to its nearest proxy, in units of the radius.
NODE_SLACK = float(np.diff(_NODE_POSITIONS).max() / 2)

# Tolerances for the tail coefficients, relative to the range and the magnitude of the values.
_SPREAD_TOLERANCE = 1e-5
_SIZE_TOLERANCE = 1e-10


def _matvec(matrix: np.ndarray, vector_col: str) -> Column:
    """Multiply a constant matrix by an array column."""

    def dot(row: Column) -> Column:
        products = F.zip_with(row, vector_col, lambda a, b: a * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(typed_literal(matrix.tolist(), "array<array<double>>"), dot)


def to_sources(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert cells to exact sources, dropping those without a positive bandwidth ``h``."""
    return (
        cells.filter("h > 0")
        .selectExpr(*keys, "h", "x AS at", "double(n) AS mass", "n * y AS total")
        .withColumns(dict.fromkeys(["proxied", "radius", "blur"], F.lit(0.0)))
    )


def _with_bin_index(
    df: DataFrame, position_col: str, width: float = BIN_WIDTH
) -> DataFrame:
    return df.withColumn(
        "stretch", F.rint(F.try_divide(position_col, F.col("h") * width))
    )


def compress_dense_bins(
    sources: DataFrame, keys: Sequence[str], width: float = BIN_WIDTH
) -> DataFrame:
    """Replace the sources in each dense bin with proxies, using map-side aggregation.

    A bin is dense if compressing it reduces its row count. Whether the approximation is accurate
    enough for a given fit is checked separately, by an error bound in ``point_fits``.

    Proxies also carry their bin index ``stretch``, the bin's ``centre`` and their ``node``. The
    cell with the largest mass in each bin is kept exact, so that many observations at a single x
    do not degrade the accuracy for neighbouring cells.
    """
    bin_keys = [*keys, "stretch"]
    binned = _with_bin_index(sources, "at", width)
    dense_bins = (
        binned.groupBy(*bin_keys)
        .agg(
            F.count("*").alias("n_cells"),
            F.max_by("at", "mass").alias("heaviest"),
            F.expr("(max(at) + min(at)) / 2 AS centre"),
            F.expr("(max(at) - min(at)) / 2 AS half_span"),
        )
        .filter(F.col("n_cells") > NUM_NODES + 1)
    )
    joined = attach(binned, dense_bins, bin_keys)

    def power_sums(weight_col: str) -> Column:
        return F.array(
            *[F.sum(monomial(**{weight_col: 1}, u=j)) for j in range(NUM_NODES)]
        )

    positions = typed_literal(_NODE_POSITIONS.tolist(), "array<double>")
    proxies = (
        joined.filter("at != heaviest")
        .withColumn("u", F.expr("(at - centre) / half_span"))
        .groupBy(*bin_keys, "h", "centre", "half_span")
        .agg(power_sums("mass").alias("masses"), power_sums("total").alias("totals"))
        .withColumn("proxied", F.get("masses", 0) / NUM_NODES)
        .withColumns(
            {
                name: _matvec(_VALUES_TO_POWER_COEFFS.T, name)
                for name in ("masses", "totals")
            }
        )
        .select("*", F.posexplode(positions).alias("node", "u"))
        .selectExpr(
            *bin_keys,
            "centre",
            "node",
            "h",
            "centre + u * half_span AS at",
            "masses[node] AS mass",
            "totals[node] AS total",
            "proxied",
            "half_span / h AS radius",
            "pow(radius, 8) / 10 AS blur",
        )
    )
    exact_sources = joined.filter("heaviest IS NULL OR at = heaviest").select(
        *sources.columns
    )
    return exact_sources.unionByName(proxies, allowMissingColumns=True)


def _is_interpolation_accurate(values_col: str) -> Column:
    """Check whether the polynomial through an array of node values is accurate between nodes."""
    min_value = F.array_min(values_col)
    max_value = F.array_max(values_col)
    max_tail_coeff = F.array_max(
        F.transform(_matvec(_VALUES_TO_TAIL_COEFFS, values_col), F.abs)
    )
    return (
        max_tail_coeff
        <= (max_value - min_value) * _SPREAD_TOLERANCE
        + F.abs(max_value) * _SIZE_TOLERANCE
    )


def interpolate(
    points: DataFrame, node_fits: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Interpolate ``columns`` from the nodes to the points in the same bin.

    The columns are null, and ``interpolated`` is false, for points outside dense bins and in bins
    where any column is missing at a node or varies too sharply to interpolate accurately.
    """
    bin_keys = [*keys, "stretch"]
    node_values = (
        node_fits.groupBy(*bin_keys, "centre", "radius")
        .agg(F.sort_array(F.collect_list(F.struct("node", *columns))).alias("nodes"))
        .select(*bin_keys, "centre", "radius", *[f"nodes.{name}" for name in columns])
    )
    for name in columns:
        node_values = node_values.filter(_is_interpolation_accurate(name))
    polynomials = node_values.withColumns(
        {name: _matvec(_VALUES_TO_POWER_COEFFS, name) for name in columns}
    )
    u = F.expr("try_divide(x - centre, radius * h)")
    return (
        attach(_with_bin_index(points, "x"), polynomials, bin_keys)
        .withColumn("u", F.when(F.abs(u) <= 1 + 1e-6, u))
        .withColumns(
            {name: evaluate_polynomial(name, "u", NUM_NODES - 1) for name in columns}
        )
        .withColumn("interpolated", F.isnotnull("u"))
        .drop("stretch", "centre", "radius", "u")
    )
