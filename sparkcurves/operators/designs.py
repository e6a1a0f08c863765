"""Least-squares spline designs: the degree, range and knots chosen before fitting.

A *design* is a row with ``degree``, the range ``lo`` to ``hi``, and ``mean_y``, which centres the
response before summing to preserve precision. Knots are given either as a count ``k`` of evenly
spaced knots or as the ascending array ``knots``. Other columns are group keys and candidate labels.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.basis import interval_index
from sparkcurves.functions.columns import typed_literal
from sparkcurves.functions.numeric import weighted_mean
from sparkcurves.operators.joins import attach, explode_values
from sparkcurves.operators.keys import grouped
from sparkcurves.operators.observations import to_singleton_cells, to_cells

DESIGN_COLUMNS = ("degree", "lo", "hi", "mean_y", "k", "knots")


class ModelSpec(NamedTuple):
    """A named spline with ``k`` evenly spaced knots; without knots it is a polynomial."""

    model: str
    degree: int
    k: int


LINEAR = ModelSpec("line", degree=1, k=0)
QUADRATIC = ModelSpec("quadratic", degree=2, k=0)


def cubic_spline(knots: int) -> ModelSpec:
    """Return the spec of a cubic regression spline with the given number of knots."""
    return ModelSpec("regression_spline", degree=3, k=knots)


@grouped
def ranges(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's ``n_rows`` and its design statistics: ``lo``, ``hi`` and ``mean_y``."""
    return cells.groupBy(*by).agg(
        F.sum("n").alias("n_rows"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        weighted_mean("y", "n").alias("mean_y"),
    )


@grouped
def with_range(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join each cell to the ``ranges`` of its group."""
    return attach(cells, ranges(cells, by), by)


def explode_knot_counts(
    df: DataFrame, knot_counts: Sequence[int], degree: int = 3
) -> DataFrame:
    """Explode rows with range columns into one row per count ``k`` of evenly spaced knots."""
    return explode_values(df, "k", knot_counts).withColumn("degree", F.lit(degree))


def explode_models(df: DataFrame, models: Sequence[ModelSpec]) -> DataFrame:
    """Explode rows with range columns into one row per model in ``models``."""
    schema = "array<struct<model: string, degree: int, k: int>>"
    return df.select(
        "*", F.inline(typed_literal([model._asdict() for model in models], schema))
    )


@grouped
def with_even_design(
    observations: DataFrame, knots: int, degree: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate observations into cells, with ``knots`` spaced evenly over each group's range."""
    cells = attach(
        to_cells(observations, by), ranges(to_singleton_cells(observations), by), by
    )
    return cells.withColumns({"degree": F.lit(degree), "k": F.lit(knots)})


def with_fixed_design(
    cells: DataFrame, breaks: Sequence[float], degree: int = 3
) -> DataFrame:
    """Add the same predefined design to all cells; ``breaks`` is ``[lo, *knots, hi]``."""
    lo, *knots, hi = map(float, breaks)
    return cells.withColumns(
        {
            "degree": F.lit(degree),
            "lo": F.lit(lo),
            "hi": F.lit(hi),
            "knots": typed_literal(knots, "array<double>"),
            "mean_y": F.lit(0.0),
        }
    )


def get_design_columns(df: DataFrame) -> list[str]:
    """Return the design column names for ``df``, using ``knots`` if present and ``k`` otherwise."""
    unused_col = "k" if "knots" in df.columns else "knots"
    return [name for name in DESIGN_COLUMNS if name != unused_col]


def assign_pieces(cells: DataFrame, max_knots: int | None = None) -> DataFrame:
    """Add each cell's ``piece`` index, its relative position ``t`` within it, and ``s = 1 - t``."""
    cells = cells.filter("lo IS NOT NULL")
    if "knots" not in cells.columns:
        return cells.selectExpr(
            "*",
            "nvl(try_divide((x - lo) * (k + 1), hi - lo), 0) AS position",
            "int(least(greatest(position, 0), k)) AS piece",
            "position - piece AS t",
            "1 - t AS s",
        )
    return cells.withColumn(
        "piece", interval_index("x", "knots", max_knots)
    ).selectExpr(
        "*",
        "nvl(get(knots, piece - 1), lo) AS x_from",
        "nvl(get(knots, piece), hi) AS x_to",
        "nvl(try_divide(x - x_from, x_to - x_from), 0) AS t",
        "nvl(try_divide(x_to - x, x_to - x_from), 1) AS s",
    )
