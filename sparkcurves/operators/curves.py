"""Model table of fitted piecewise polynomials, and prediction from it."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.functions.basis import grid_point, interval_index, evaluate_polynomial
from sparkcurves.functions.columns import typed_literal
from sparkcurves.functions.numeric import finite_or_null
from sparkcurves.operators.joins import attach, attach_materialized, lookup
from sparkcurves.operators.keys import GroupKeys, grouped
from sparkcurves.operators.ordering import amount_up_to
from sparkcurves.sources.publishing import publish, read_published
from sparkcurves.workspace import materialize

# Default number of evenly spaced points at which a curve is evaluated for plotting.
GRID_SIZE = 400

MODEL_COLUMNS = ("degree", "lo", "hi", "knots", "coefficients", "segment", "mean_y")

# Model columns needed for prediction, aliased to avoid collisions with the input columns.
_CURVE_EXPRS = (
    "lo AS _lo",
    "knots AS _knots",
    "coefficients AS _coefficients",
    "mean_y AS _mean_y",
)


def with_grid(bounds: DataFrame, size: int = GRID_SIZE) -> DataFrame:
    """Explode each row's ``lo`` to ``hi`` range into evenly spaced points: ``grid_no`` and ``x``."""
    return (
        bounds.withColumn("grid_no", F.explode(F.sequence(F.lit(0), F.lit(size - 1))))
        .withColumn("x", grid_point("lo", "hi", "grid_no", size))
        .drop("lo", "hi")
    )


@grouped
def grid_over(
    points: DataFrame, by: Sequence[str] = (), size: int = GRID_SIZE
) -> DataFrame:
    """Build a grid from each group's minimum to its maximum ``x``, inclusive."""
    bounds = points.groupBy(*by).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    return with_grid(bounds, size)


def _with_curve_value(
    points: DataFrame, degree: int, max_knots: int | None, output_col: str
) -> DataFrame:
    """Evaluate each row's curve at its ``x`` and drop the ``_CURVE_EXPRS`` columns."""
    # The explode stops Spark from inlining the search into every term of a downstream filter.
    piece = F.explode(F.array(interval_index("x", "_knots", max_knots)))
    return (
        points.withColumn("_piece", piece)
        .withColumn("_terms", F.get("_coefficients", "_piece"))
        .withColumn(
            "_offset", finite_or_null("x") - F.expr("nvl(get(_knots, _piece - 1), _lo)")
        )
        .withColumn(
            output_col,
            F.nanvl(evaluate_polynomial("_terms", "_offset", degree), "_mean_y"),
        )
        .drop(
            "_lo", "_knots", "_coefficients", "_mean_y", "_piece", "_terms", "_offset"
        )
    )


def predict_from_arrays(
    points: DataFrame,
    breaks: np.ndarray,
    coefficients: np.ndarray,
    output_col: str = "fitted",
) -> DataFrame:
    """Add predictions from a single small curve held in NumPy arrays on the driver."""
    curve_literals = {
        "_lo": F.lit(float(breaks[0])),
        "_knots": typed_literal(breaks[1:-1].tolist(), "array<double>"),
        "_coefficients": typed_literal(coefficients.tolist(), "array<array<double>>"),
        "_mean_y": F.lit(None),
    }
    degree = coefficients.shape[1] - 1
    n_knots = len(breaks) - 2
    return _with_curve_value(
        points.withColumns(curve_literals), degree, n_knots, output_col
    )


@dataclass(frozen=True)
class Curves:
    """Model table with one curve per ``by`` group. Polynomials and all splines share its schema.

    ``coefficients[i]`` holds piece ``i`` in ascending powers of the offset from its left end, which
    is ``lo`` or a knot. The end pieces are used for extrapolation. A curve that could not be fitted
    has null coefficients and null predictions. ``mean_y`` is the mean training response.

    A curve with very many knots is ``segmented`` into several rows, numbered by ``segment`` from 0
    along the x axis. ``degree``, ``max_knots`` and ``n_bytes`` are upper bounds for the whole
    table. If ``n_bytes`` is not set, the table size is measured on each prediction call.
    """

    table: DataFrame
    by: Sequence[str] = ()
    degree: int = 3
    max_knots: int | None = None
    segmented: bool = False
    n_bytes: int | None = None

    def only(self, key: str, value: str | int) -> Self:
        """Filter to curves where ``key`` equals ``value`` and drop it, so points need not have it."""
        keys = GroupKeys([key])
        filtered = (
            keys.hide(self.table)
            .filter(F.col(keys.inside(key)) == value)
            .drop(*keys.hidden)
        )
        return replace(
            self, table=filtered, by=[name for name in self.by if name != key]
        )

    def materialized(self) -> Self:
        """Materialize the model table so that reusing it does not recompute the fit."""
        return replace(self, table=materialize(self.table))

    def save(self, path: str) -> Self:
        """Publish the model table and return the stored copy."""
        return replace(self, table=publish(self.table, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str, by: Sequence[str] = ()) -> Self:
        """Read the latest model table written by ``save``."""
        table = read_published(spark, path)
        stat_exprs = "array_size(coefficients[0]) - 1", "array_size(knots)", "segment"
        maxima = (
            GroupKeys(by)
            .hide(table)
            .selectExpr(*[f"max({expr})" for expr in stat_exprs])
        )
        degree, max_knots, last_segment = maxima.first()
        return cls(table, by, degree or 0, max_knots, segmented=bool(last_segment))

    @grouped
    def pieces(self) -> DataFrame:
        """Return one row per piece: ``piece_no`` in its segment, ``x_from``, ``x_to``, ``terms``."""
        return (
            self.table.select(
                "*", F.posexplode("coefficients").alias("piece_no", "terms")
            )
            .withColumn("x_from", F.expr("nvl(get(knots, piece_no - 1), lo)"))
            .withColumn("x_to", F.expr("nvl(get(knots, piece_no), hi)"))
            .drop("knots", "coefficients")
        )

    @grouped
    def predict(self, points: DataFrame, output_col: str = "fitted") -> DataFrame:
        """Add the value of each point's curve at its ``x``, or null if x is not finite.

        Falls back to the mean training response if a fitted curve evaluates to NaN at a finite x.
        """
        if self.segmented:
            joined = self._join_segments(points)
        else:
            curves = self.table.selectExpr(*self.by, *_CURVE_EXPRS)
            joined = attach_materialized(points, curves, self.by, self.n_bytes)
        return _with_curve_value(joined, self.degree, self.max_knots, output_col)

    def at(self, values: Column) -> DataFrame:
        """Evaluate each curve at an array of values, which may vary by row: ``x`` and ``fitted``."""
        return replace(
            self, table=self.table.withColumn("_values", values)
        )._at_own_values()

    @grouped
    def on_grid(self, size: int = GRID_SIZE) -> DataFrame:
        """Evaluate each curve on a grid over its own range: ``grid_no``, ``x`` and ``fitted``."""
        if self.segmented:
            endpoints = self.table.select(
                *self.by, F.explode(F.array("lo", "hi")).alias("x")
            )
            return self.predict(grid_over(endpoints, self.by, size))
        points = with_grid(
            self.table.selectExpr(*self.by, "lo", "hi", *_CURVE_EXPRS), size
        )
        return _with_curve_value(points, self.degree, self.max_knots, "fitted")

    @grouped
    def _at_own_values(self) -> DataFrame:
        if self.segmented:
            first_segments = self.table.filter("segment = 0")
            return self.predict(
                first_segments.select(*self.by, F.explode("_values").alias("x"))
            )
        points = self.table.withColumn("x", F.explode("_values")).selectExpr(
            *self.by, "x", *_CURVE_EXPRS
        )
        return _with_curve_value(points, self.degree, self.max_knots, "fitted")

    def _join_segments(self, points: DataFrame) -> DataFrame:
        """As-of join each point to its segment by counting the segment boundaries up to its x."""
        boundaries = self.table.filter("segment > 0").selectExpr(
            *self.by, "lo AS x", "1 AS amount"
        )
        segment_ids = amount_up_to(points, boundaries, self.by).withColumnRenamed(
            "amount", "_segment"
        )
        assigned_points = attach(points, segment_ids, [*self.by, "x"])
        segments = self.table.selectExpr(*self.by, "segment AS _segment", *_CURVE_EXPRS)
        join_keys = [*self.by, "_segment"]
        return lookup(assigned_points, segments, join_keys, n_bytes=self.n_bytes).drop(
            "_segment"
        )
