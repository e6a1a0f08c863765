"""Pointwise local polynomial regression using a band join between query points and sources.

The kernel is truncated at ``GAUSSIAN_CUTOFF`` bandwidths, so the x axis is split into tiles of that
width and each point is joined to the sources in its own and the two adjacent tiles. Eight weighted
sums per point then give closed-form fits of degrees 0 to 2, together with a bound on the error from
proxies and rounding. The few fits that fail this stability check are recomputed more accurately.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.columns import alias_columns
from sparkcurves.functions.kernel import (
    GAUSSIAN_CUTOFF,
    gaussian_weight,
    scaled_distance,
)
from sparkcurves.functions.numeric import is_finite, monomial
from sparkcurves.operators.joins import lookup, estimate_row_bytes
from sparkcurves.operators.stretches import NODE_SLACK, BIN_WIDTH, compress_dense_bins
from sparkcurves.workspace import materialize, materialize_with_metrics, spread

# A fit is unstable if it could amplify the proxy approximation error by more than this factor ...
_MAX_ERROR_AMPLIFICATION = 1e4
# ... or if cancellation during elimination leaves a pivot below this fraction of the original sum.
_MIN_PIVOT_RATIO = 1e-5

# Unstable fits are retried with progressively narrower bins, and finally with the exact sources.
_FALLBACK_BIN_WIDTHS = (BIN_WIDTH / 16, BIN_WIDTH / 256, BIN_WIDTH / 4096)

# Tile width in bandwidths. Proxies need a slightly wider cutoff than the cells they replace.
_TILE_WIDTH = GAUSSIAN_CUTOFF + NODE_SLACK

# Closed-form solution from the sums s<j> = sum(w d^j) and t<j> = sum(w y d^j), evaluated at d = z.
# The basis polynomials are orthogonal under the weights, so each degree adds one term to the
# previous one. pivot<j> is the weighted squared norm of a basis polynomial. gain<j> bounds the
# fit's sensitivity to an error in the weight of any source within the cutoff.
_SOLUTION_EXPRS_BY_DEGREE = (
    (
        "try_divide(t0, s0) AS value0",
        "try_divide(1, abs(s0)) AS gain0",
    ),
    (
        "try_divide(s1, s0) AS m1",
        "z - m1 AS lean",
        "s2 - m1 * s1 AS pivot1",
        "t1 - m1 * t0 AS rest1",
        "value0 + try_divide(rest1, pivot1) * lean AS value1",
        "gain0 + try_divide((1 + abs(lean)) * (reach + abs(lean)), abs(pivot1)) AS gain1",
    ),
    (
        "try_divide(s2, s0) AS m2",
        "try_divide(s3 - m1 * s2, pivot1) AS tilt",
        "z * z - m2 - tilt * lean AS bend",
        "s4 - m2 * s2 - tilt * tilt * pivot1 AS pivot2",
        "value1 + try_divide(t2 - m2 * t0 - tilt * rest1, pivot2) * bend AS value2",
        "gain1 + try_divide((1 + abs(bend)) * (reach * reach + abs(bend)), abs(pivot2)) AS gain2",
    ),
)
MAX_DEGREE = len(_SOLUTION_EXPRS_BY_DEGREE) - 1


class MaterializedFits(NamedTuple):
    """A table with one row of fits per group and x, and its estimated size in bytes."""

    table: DataFrame
    n_bytes: int


def _tile_index(df: DataFrame) -> Column:
    """Return the tile index, computed from ``x`` for query points and from ``at`` for sources."""
    return F.rint(
        F.try_divide("x" if "x" in df.columns else "at", F.col("h") * _TILE_WIDTH)
    )


@dataclass(frozen=True)
class PointFitter:
    """Fits local polynomials up to ``degree`` to the ``exact`` sources, grouped by ``keys``."""

    exact: DataFrame
    keys: Sequence[str]
    degree: int

    def fit(
        self, points: DataFrame, sources: DataFrame, n_bytes: int | None = None
    ) -> MaterializedFits:
        """Compute fits at each distinct x in ``points`` that has a source within the cutoff.

        ``sources`` may be exact or compressed. ``n_bytes`` is the size hint passed to ``lookup``.
        """
        distinct_points = (
            points.filter(is_finite("x")).select(*self.keys, "x", "h").distinct()
        )
        query_points = spread(distinct_points, *self.keys, "x").withColumn(
            "anchor", F.col("x")
        )
        pairs = self._pairs(query_points, sources.select(*self.exact.columns), n_bytes)
        fits = self._solve(pairs)
        fits, n_unstable, fit_bytes = materialize_with_metrics(
            fits, F.count_if(~F.col("sound")), F.sum(estimate_row_bytes(fits))
        )
        if n_unstable:
            fits = self._redo_delicate(fits)
        return MaterializedFits(
            fits.drop("h", "heaviest", "proxied", "sound"), fit_bytes or 0
        )

    def _redo_delicate(self, fits: DataFrame) -> DataFrame:
        """Recompute the fits that failed the stability check (``sound`` is false).

        Distances are re-centred on the source with the largest weight. This keeps its weight out
        of the higher-order sums, where it would dominate the other sources.
        """

        def refit(unstable_fits: DataFrame, sources: DataFrame) -> DataFrame:
            points = unstable_fits.selectExpr(
                *self.keys, "x", "h", "heaviest AS anchor"
            )
            return materialize(self._solve(self._pairs(sources, points)))

        needs_finer_bins = F.expr("NOT sound AND proxied > 0")
        for width in _FALLBACK_BIN_WIDTHS:
            if fits.filter(needs_finer_bins).isEmpty():
                break
            finer_sources = materialize(
                compress_dense_bins(self.exact, self.keys, width)
            )
            fits = fits.filter(~needs_finer_bins).unionByName(
                refit(fits.filter(needs_finer_bins), finer_sources)
            )
        return fits.filter("sound").unionByName(
            refit(fits.filter("NOT sound"), self.exact)
        )

    def _pairs(
        self, large_df: DataFrame, small_df: DataFrame, n_bytes: int | None = None
    ) -> DataFrame:
        """Band-join query points and sources; either can be passed as ``small_df``."""
        tile = _tile_index(small_df)
        candidate_tiles = F.explode(F.array_distinct(F.array(tile - 1, tile, tile + 1)))
        return lookup(
            large_df.withColumn("tile", _tile_index(large_df)),
            small_df.withColumn("tile", candidate_tiles).drop("h"),
            [*self.keys, "tile"],
            how="inner",
            where=F.abs(scaled_distance("at", "x", "h"))
            < F.col("radius") * NODE_SLACK + GAUSSIAN_CUTOFF,
            n_bytes=n_bytes,
        )

    def _sums(self, pairs: DataFrame) -> DataFrame:
        """Aggregate each point's pairs into weighted moments of the distance from its ``anchor``.

        ``doubt`` is the approximation error from proxies, in units of the smallest kernel weight.
        Proxies contribute their full mass to it if the kernel cutoff falls inside their bin.
        """
        distance = scaled_distance("at", "x", "h")
        is_truncated = F.abs(distance) + F.col("radius") * 2 > GAUSSIAN_CUTOFF
        weighted = pairs.withColumns(
            {"kernel": gaussian_weight(distance), "is_cut": is_truncated}
        )
        moments = {
            f"s{j}": F.sum(monomial(w=1, d=j)) for j in range(2 * self.degree + 1)
        }
        moments |= {f"t{j}": F.sum(monomial(wy=1, d=j)) for j in range(self.degree + 1)}
        return (
            weighted.selectExpr("*", "kernel * mass AS w", "kernel * total AS wy")
            .withColumn("d", scaled_distance("at", "anchor", "h"))
            .groupBy(*self.keys, "x")
            .agg(
                *alias_columns(moments),
                F.max("h").alias("h"),
                F.max("anchor").alias("anchor"),
                F.max_by("at", "w").alias("heaviest"),
                F.count("*").alias("partners"),
                F.sum("mass").cast("bigint").alias("n_support"),
                F.sum("proxied").alias("proxied"),
                F.expr("sum(proxied * IF(is_cut, 1, blur)) AS doubt"),
            )
        )

    def _solve(self, pairs: DataFrame) -> DataFrame:
        """Return one row per matched point, with its fits and the stability flag ``sound``."""
        degrees = range(self.degree + 1)
        solution_exprs = [
            expr for degree in degrees for expr in _SOLUTION_EXPRS_BY_DEGREE[degree]
        ]
        stability_checks = [
            f"(proxied = 0 OR doubt * gain{self.degree} < {_MAX_ERROR_AMPLIFICATION})"
        ] + [
            f"(partners <= {j} OR pivot{j} > {_MIN_PIVOT_RATIO} * abs(s{2 * j}))"
            for j in degrees[1:]
        ]
        input_columns = {
            "z": scaled_distance("x", "anchor", "h"),
            "reach": F.lit(GAUSSIAN_CUTOFF),
        }
        return (
            self._sums(pairs)
            .withColumns(input_columns)
            .selectExpr("*", *solution_exprs)
            .selectExpr(
                *self.keys,
                "x",
                "h",
                "heaviest",
                "proxied",
                "n_support",
                "s0 AS kernel_mass",
                *[f"IF(partners > {j}, value{j}, NULL) AS fit{j}" for j in degrees],
                f"nvl({' AND '.join(stability_checks)}, false) AS sound",
            )
        )
