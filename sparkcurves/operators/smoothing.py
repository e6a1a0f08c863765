"""Cubic smoothing splines with a knot at (nearly) every distinct x.

The number of unknowns equals the number of distinct x values in the group, which is unbounded.
Groups with up to ``MAX_WHOLE_POINTS`` values are solved in a single task, and larger groups are
distributed across tasks by ``long_splines``. Both paths use the same algorithm and produce the same
exact solution.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.numeric import is_finite, weighted_mean
from sparkcurves.numerics.smoother import SplineBlock, SmoothingRule, Segment
from sparkcurves.operators.curves import Curves
from sparkcurves.operators.joins import (
    explode_values,
    join_null_safe,
    lookup,
    estimate_row_bytes,
)
from sparkcurves.operators.keys import grouped
from sparkcurves.operators.least_squares import LeastSquares
from sparkcurves.operators.long_splines import (
    SEGMENT_SCHEMA,
    to_curve_table,
    fit_in_blocks,
    collect_sorted_points,
)
from sparkcurves.operators.observations import to_singleton_cells
from sparkcurves.operators.tasks import solve_rows
from sparkcurves.workspace import materialize, materialize_with_metrics

MAX_WHOLE_POINTS = 1024

# Minimum number of distinct x for a budgeted spline, and the default squared error allowed for each.
MIN_BUDGETED_SPLINE_POINTS = 4
BUDGET_PER_POINT = 1.0

# Estimated size of a knot and its four coefficients, plus amortised overhead for the linear ends.
_BYTES_PER_PIECE = 128

_BUDGET_RULE = SmoothingRule("jumps", "rss")
_PENALTY_RULE = SmoothingRule("curvature", None)
_DEGREES_OF_FREEDOM_RULE = SmoothingRule("curvature", "df")


def fit_budgeted_splines(
    cells: DataFrame, by: Sequence[str] = (), budget_per_point: float = BUDGET_PER_POINT
) -> Curves:
    """Fit the smoothest spline whose squared error, over one point per cell, is within a budget.

    Each point uses its cell's ``first_y``. The fit minimises the sum of squared jumps in the third
    derivative (Dierckx, *Curve and Surface Fitting with Splines*), so if a single cubic polynomial
    meets the budget it is returned with a null ``penalty``. Groups with fewer than
    ``MIN_BUDGETED_SPLINE_POINTS`` cells are skipped.
    """
    cells = cells.withColumn("_goal", F.lit(budget_per_point))
    budget = F.expr("count(*) * max(_goal)")
    return _fit_smoothing_splines(
        cells,
        by,
        _BUDGET_RULE,
        budget,
        solvable=F.col("size") >= MIN_BUDGETED_SPLINE_POINTS,
    )


def fit_penalized_splines(
    cells: DataFrame, penalty: Column | float, by: Sequence[str] = ()
) -> Curves:
    """Fit the curve that minimises squared error plus ``penalty`` times its integrated curvature.

    The result is a natural cubic spline, which extrapolates linearly outside its range. The
    penalty may depend on the ``by`` columns. Groups with a single cell or a non-positive penalty
    are skipped.
    """
    cells = cells.withColumn("_goal", F.lit(penalty))
    return _fit_smoothing_splines(
        cells,
        by,
        _PENALTY_RULE,
        F.max("_goal"),
        solvable=F.expr("size >= 2 AND goal > 0"),
    )


def fit_splines_with_df(
    cells: DataFrame, target_df: Column | float, by: Sequence[str] = ()
) -> Curves:
    """Fit a penalised spline, solving for the ``penalty`` that gives the target degrees of freedom.

    ``target_df`` is the effective degrees of freedom and may depend on the ``by`` columns. Groups
    are skipped unless it lies strictly between 2 (a straight line) and their number of cells.
    """
    cells = cells.withColumn("_goal", F.lit(target_df))
    solvable = F.expr("goal > 2 AND goal < size")
    return _fit_smoothing_splines(
        cells, by, _DEGREES_OF_FREEDOM_RULE, F.max("_goal"), solvable
    )


@grouped
def _fit_smoothing_splines(
    cells: DataFrame,
    by: Sequence[str],
    rule: SmoothingRule,
    goal: Column,
    solvable: Column,
) -> Curves:
    """Fit each group that satisfies ``solvable``; ``goal`` is an aggregate giving its target."""
    keys = list(by) or ["whole"]
    cells = cells if by else explode_values(cells, "whole", [0])
    point_expr = "array(x, 1D, first_y)" if rule == _BUDGET_RULE else "array(x, n, y)"
    cells = materialize(
        cells.selectExpr(*keys, "x", "n", "y", "_goal", f"{point_expr} AS point")
    )
    groups = cells.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.array(F.min("x"), F.max("x")).alias("breaks"),
        (F.max("x") - F.min("x")).alias("width"),
        F.sum(F.get("point", 1)).alias("weight"),
        weighted_mean("y", "n").alias("mean_y"),
        goal.cast("double").alias("goal"),
        F.lit(np.inf).alias("cubic_rss"),
    )
    groups = groups.filter(solvable & is_finite("width", "mean_y"))
    points = cells.select(*keys, "x", "point")
    is_large = F.col("size") > MAX_WHOLE_POINTS
    size_metrics = (
        F.count_if(is_large),
        F.sum(estimate_row_bytes(groups)),
        F.sum("size"),
        F.max("size"),
    )
    groups, n_large, n_bytes, n_points, max_group_size = materialize_with_metrics(
        groups, *map(F.zeroifnull, size_metrics)
    )

    small_group_points = lookup(
        points, groups.filter(~is_large), keys, "inner", n_bytes=n_bytes
    )
    segments = [_fit_single_block_groups(small_group_points, keys, rule)]
    large_groups = groups.filter(is_large)
    if n_large and rule == _BUDGET_RULE:
        is_cubic = F.expr("cubic_rss <= goal")
        large_groups, n_large = materialize_with_metrics(
            _with_cubic_fits(points, large_groups, keys, n_bytes), F.count_if(~is_cubic)
        )
        segments.append(large_groups.filter(is_cubic).select(segments[0].columns))
        large_groups = large_groups.filter(~is_cubic)
    if n_large:
        segments.append(
            fit_in_blocks(points, large_groups, keys, rule, max_group_size, n_bytes)
        )

    table = to_curve_table(reduce(DataFrame.unionByName, segments), by)
    curve_bytes = 2 * n_bytes + _BYTES_PER_PIECE * n_points
    return Curves(materialize(table), by, segmented=n_large > 0, n_bytes=curve_bytes)


def _solve_single_block(
    rule: SmoothingRule, points: np.ndarray, goal: float
) -> Segment:
    (x, weight, y), cubic_rss = points.T, np.inf
    if rule == _BUDGET_RULE:
        cubic = np.polynomial.Polynomial.fit(x - x[0], y, 3)
        cubic_rss = ((cubic(x - x[0]) - y) ** 2).sum()
        if len(x) == MIN_BUDGETED_SPLINE_POINTS or cubic_rss <= goal:
            return Segment(x[[0, -1]], [cubic.convert().coef.tolist()], penalty=None)
    block = SplineBlock.of_points(rule, points)
    search = rule.begin(goal, len(x), x[-1] - x[0], weight.sum(), cubic_rss)
    while not search.is_settled:
        search = rule.advance(search, block.digest(search.at))
    return block.segment(search.at)


def _fit_single_block_groups(
    points: DataFrame, keys: list[str], rule: SmoothingRule
) -> DataFrame:
    collected = collect_sorted_points(points, keys, carry=["goal", "mean_y"])
    collected = collected.withColumn("segment", F.lit(0).cast("bigint"))
    return solve_rows(
        collected,
        partial(_solve_single_block, rule),
        ["points", "goal"],
        SEGMENT_SCHEMA,
    )


def _with_cubic_fits(
    points: DataFrame, groups: DataFrame, keys: list[str], n_bytes: int
) -> DataFrame:
    """Add each group's least-squares cubic as a segment, along with its ``cubic_rss``."""
    designs = groups.selectExpr(
        *keys, "3 AS degree", "0 AS k", "breaks[0] AS lo", "breaks[1] AS hi", "mean_y"
    )
    cells = to_singleton_cells(lookup(points, designs, keys, "inner", n_bytes=n_bytes))
    fitted = LeastSquares(keys, max_knots=0).fit(
        cells.withColumn("y", F.get("point", 2))
    )
    cubics = fitted.table.selectExpr(
        *keys,
        "segment",
        "coefficients",
        "double(NULL) AS penalty",
        "nvl(train_mse * n_train, double('inf')) AS cubic_rss",
    )
    return join_null_safe(cubics, groups.drop("cubic_rss"), keys)
