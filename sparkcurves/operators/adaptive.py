"""Adaptive least-squares splines that add knots where the fit is worst until an RSS budget is met.

Candidate knots come from a mesh that is evenly spaced by rank. Each pass aggregates the points per
mesh interval, selects knots for each *section* of the mesh to meet its share of the budget, and
runs one distributed spline fit on all selected knots. Curves still over budget get another pass
with a finer mesh or tighter shares. In the limit every point is a knot, so any budget can be met.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkcurves.numerics.normal_equations import SplineFit, merge_pieces
from sparkcurves.numerics.smoother import SmoothingRule
from sparkcurves.operators.curves import Curves
from sparkcurves.operators.joins import (
    explode_values,
    join_null_safe,
    lookup,
    materialize_with_size,
)
from sparkcurves.operators.keys import grouped
from sparkcurves.operators.least_squares import sufficient_stat_terms
from sparkcurves.operators.long_splines import (
    GROUP_STAT_COLUMNS,
    to_curve_table,
    fit_in_blocks,
    collect_sorted_points,
)
from sparkcurves.operators.observations import to_singleton_cells
from sparkcurves.operators.ordering import with_position
from sparkcurves.operators.smoothing import MIN_BUDGETED_SPLINE_POINTS
from sparkcurves.operators.tasks import solve_rows
from sparkcurves.workspace import materialize, materialize_with_metrics

# The initial mesh is one section; each refinement multiplies its interval count by the factor.
INTERVALS_PER_SECTION = 256
REFINEMENT_FACTOR = 16

# Fraction of a section's pieces to split per iteration (at least one piece).
_SPLIT_FRACTION = 1 / 8
# Retries scale the target by the safety factor; at or below the minimum, every knot is kept.
_SAFETY, _LEAST_AIM = 0.9, 1e-3
# Standard errors added to the noise estimate when setting the budget, to avoid overfitting.
_NOISE_MARGIN = 2
# Points per window partition when comparing neighbours to estimate noise.
_NOISE_WINDOW_SIZE = 4096

_LEAST_SQUARES_RULE = SmoothingRule(roughness=None, statistic=None)


def fit_adaptive_splines(
    cells: DataFrame,
    by: Sequence[str] = (),
    budget_per_point: Column | float | None = None,
) -> Curves:
    """Fit splines with a near-minimal ``n_knots`` such that ``rss`` is within ``budget``.

    As with the budgeted smoothing spline, each cell contributes one point, using its ``first_y``,
    and a group needs at least ``MIN_BUDGETED_SPLINE_POINTS``. ``budget_per_point`` may depend on
    the ``by`` columns. Where it is null, the budget is the noise estimated from neighbouring points.
    """
    budget_col = F.lit(budget_per_point).cast("double")
    return _fit_adaptive(cells.withColumn("_per_point", budget_col), by)


@grouped
def _fit_adaptive(cells: DataFrame, by: Sequence[str]) -> Curves:
    keys = list(by) or ["whole"]
    cells = cells if by else explode_values(cells, "whole", [0])
    points = materialize(_with_error_allowances(cells, keys))
    search_state = materialize(
        points.groupBy(*keys).agg(
            F.count("*").alias("n_points"),
            F.avg("y").alias("mean_y"),
            F.sum("allowance").alias("budget"),
            F.least(F.count("*") - 1, F.lit(INTERVALS_PER_SECTION)).alias("intervals"),
            F.lit(1.0).alias("aim"),
        )
    )
    is_finished = F.expr("NOT rss > budget OR isnan(rss) OR aim < 0")
    tables, segmented = [], False
    while not tables or not search_state.isEmpty():
        curves, results = _run_search_pass(points, search_state, keys)
        finished = results.filter(is_finished).select(
            *keys, "n_points", "n_knots", "rss", "budget"
        )
        tables.append(lookup(curves.table, finished, keys, "inner", salt=["segment"]))
        segmented |= curves.segmented
        search_state = _update_search_params(results.filter(~is_finished))
    table = reduce(DataFrame.unionByName, tables).drop("whole")
    return Curves(materialize(table), by, segmented=segmented)


def _with_error_allowances(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank the points and add ``allowance``, each point's contribution to its group's budget.

    Noise is estimated from each point's scaled residual against the line through its two neighbours
    (Gasser, Sroka and Jennen-Steinmetz, 1986), which is largely insensitive to any smooth signal.
    """
    ranked = with_position(
        cells.selectExpr(*keys, "x", "first_y AS y", "_per_point"), ["x"], keys
    )
    window = Window.partitionBy(
        *keys, F.floor(F.col("pos") / _NOISE_WINDOW_SIZE)
    ).orderBy("pos")
    left, right = (shift(F.struct("x", "y")).over(window) for shift in (F.lag, F.lead))
    weight = (right["x"] - F.col("x")) / (right["x"] - left["x"])
    residual = weight * left["y"] + (1 - weight) * right["y"] - F.col("y")
    variance = residual * residual / (1 + weight * weight + (1 - weight) * (1 - weight))
    size = F.col("size")
    n_residuals = size - 2 * F.ceil(size / _NOISE_WINDOW_SIZE)
    scale = (size + _NOISE_MARGIN * F.sqrt(2 * size)) / n_residuals
    allowance = F.coalesce("_per_point", variance * scale, F.lit(0.0)).alias(
        "allowance"
    )
    return ranked.filter(size >= MIN_BUDGETED_SPLINE_POINTS).select(
        *keys, "pos", "x", "y", allowance
    )


def _update_search_params(over_budget: DataFrame) -> DataFrame:
    """Refine the mesh if it is exhausted and can be refined; otherwise lower the target ``aim``."""
    refined_intervals = F.least(
        F.col("intervals") * REFINEMENT_FACTOR, F.col("n_points") - 1
    )
    should_refine = F.col("used_up") & (refined_intervals > F.col("intervals"))
    reduced_aim = F.col("aim") * F.col("budget") / F.col("rss") * _SAFETY
    aim = (
        F.when(should_refine, 1.0)
        .when(reduced_aim > _LEAST_AIM, reduced_aim)
        .otherwise(-1.0)
    )
    intervals = F.when(should_refine, refined_intervals).when(
        aim < 0, F.col("n_points") - 1
    )
    updates = {"aim": aim, "intervals": intervals.otherwise(F.col("intervals"))}
    return over_budget.withColumns(updates).drop("n_knots", "used_up", "rss")


def _run_search_pass(
    points: DataFrame, search_state: DataFrame, keys: Sequence[str]
) -> tuple[Curves, DataFrame]:
    """Return one pass's curves, and ``search_state`` with ``n_knots``, ``used_up`` and ``rss``."""
    active_points = lookup(points, search_state, keys, "inner", salt=["pos"])
    sections = collect_sorted_points(
        _aggregate_mesh_sums(active_points, keys),
        [*keys, "section"],
        ["aim", "is_last"],
    )
    output_schema = "breaks array<array<double>>, used_up boolean"
    section_knots = solve_rows(
        sections, _choose_knots, ["points", "section", "is_last", "aim"], output_schema
    )
    breaks = section_knots.select(*keys, "used_up", F.explode("breaks").alias("point"))
    breaks, n_breaks = materialize_with_metrics(
        breaks.withColumn("x", F.get("point", 0)), F.count("*")
    )

    groups, n_bytes = materialize_with_size(
        search_state.withColumns(dict.fromkeys(GROUP_STAT_COLUMNS, F.lit(1.0)))
    )
    segments = fit_in_blocks(
        breaks, groups, keys, _LEAST_SQUARES_RULE, n_breaks, n_bytes
    )
    uncentred = F.expr(
        "transform(coefficients, c -> array(c[0] + mean_y, c[1], c[2], c[3]))"
    )
    table = materialize(
        to_curve_table(segments.withColumn("coefficients", uncentred), keys)
    )
    curves = Curves(
        table.drop("penalty"), keys, segmented=not table.filter("segment > 0").isEmpty()
    )

    predictions = curves.predict(active_points.select(*keys, "pos", "x", "y"))
    errors = predictions.groupBy(*keys).agg(
        F.expr("sum((y - fitted) * (y - fitted)) AS rss")
    )
    knot_counts = breaks.groupBy(*keys).agg(
        (F.count("*") - 2).alias("n_knots"), F.bool_or("used_up").alias("used_up")
    )
    return curves, materialize(
        join_null_safe(join_null_safe(search_state, knot_counts, keys), errors, keys)
    )


def _aggregate_mesh_sums(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each mesh interval's ``section`` and a ``point`` ``[from, to, allowance, sums...]``."""

    def bucket_index(position: str, total: str, n_buckets: str) -> Column:
        return F.expr(
            f"least({position}::decimal(18) * ({n_buckets}) DIV ({total}), {n_buckets} - 1)"
        )

    bucketed = points.withColumn(
        "piece", bucket_index("pos", "n_points - 1", "intervals")
    )
    # Each interval ends where the next begins; the last one ends at its own last point.
    bounds = (
        bucketed.groupBy(*keys, "piece")
        .agg(F.min("x").alias("first"), F.max("x").alias("last"))
        .selectExpr(
            *keys,
            "stack(2, piece, first, last, piece - 1, first, first) AS (piece, a, b)",
        )
        .groupBy(*keys, "piece")
        .agg(F.min("a").alias("x_from"), F.max("b").alias("x_to"))
    )
    with_bounds = lookup(
        to_singleton_cells(bucketed),
        materialize(bounds),
        [*keys, "piece"],
        salt=["pos"],
    )
    n_sections = f"ceil(intervals / {INTERVALS_PER_SECTION})"
    section = bucket_index("piece", "intervals", n_sections)
    sum_exprs = map(F.sum, [F.col("allowance"), *sufficient_stat_terms(3)])
    return (
        with_bounds.selectExpr("*", "(x - x_from) / (x_to - x_from) AS t", "1 - t AS s")
        .withColumn("r", F.expr("y - mean_y"))
        .withColumns({"section": section, "is_last": section == F.expr(n_sections) - 1})
        .groupBy(*keys, "section", "is_last", "aim", "x_from", "x_to")
        .agg(F.array("x_from", "x_to", *sum_exprs).alias("point"))
    )


def _choose_knots(
    intervals: np.ndarray, section: int, is_last: bool, aim: float
) -> tuple:
    """Return a section's breaks with their per-piece sums, and whether the mesh was exhausted."""
    mesh = np.r_[intervals[:, 0], intervals[-1, 1]]
    sums = intervals[:, 3:]
    max_rss = aim * intervals[:, 2].sum()
    last_idx = len(sums)
    break_idx = (
        np.array([0, last_idx]) if aim >= 0 else np.r_[0, 2 : last_idx - 1, last_idx]
    )
    while True:
        piece_sums = merge_pieces(mesh, sums, break_idx)
        fit = SplineFit(mesh[break_idx], 3, piece_sums)
        over_budget = bool(fit.squared_error(piece_sums) > max_rss)
        # A knot adjacent to either end would add a coefficient that the data cannot determine.
        midpoints = np.clip((break_idx[:-1] + break_idx[1:]) // 2, 2, last_idx - 2)
        splittable = np.flatnonzero(
            (break_idx[:-1] < midpoints) & (midpoints < break_idx[1:])
        )
        if not (over_budget and len(splittable)):
            break
        gains = _estimate_split_gains(
            mesh, sums, break_idx, fit.piece_errors(piece_sums)
        )[splittable]
        top_splits = np.argsort(-gains, kind="stable")[
            : max(int(len(break_idx) * _SPLIT_FRACTION), 1)
        ]
        break_idx = np.union1d(break_idx, midpoints[splittable[top_splits]])

    # Sections are fitted with free ends. Extra boundary knots limit the error added by joining them.
    break_idx = np.union1d(
        break_idx, [1 if section else 0, last_idx if is_last else last_idx - 1]
    )
    breaks = np.column_stack(
        [mesh[break_idx], np.vstack([merge_pieces(mesh, sums, break_idx), 0 * sums[0]])]
    )
    return (breaks if is_last else breaks[:-1]).tolist(), over_budget


def _estimate_split_gains(
    mesh: np.ndarray, sums: np.ndarray, break_idx: np.ndarray, errors: np.ndarray
) -> np.ndarray:
    """Estimate each piece's reduction in squared error from fitting a separate cubic to each half.

    Raw errors are mostly noise, so ranking by them would place knots wherever the data is densest.
    """
    split_idx = np.union1d(break_idx, (break_idx[:-1] + break_idx[1:]) // 2)
    half_sums = merge_pieces(mesh, sums, split_idx)[:, None, :]
    half_fits = SplineFit(
        np.column_stack([mesh[split_idx[:-1]], mesh[split_idx[1:]]]), 3, half_sums
    )
    return errors - np.add.reduceat(
        half_fits.squared_error(half_sums), np.searchsorted(split_idx, break_idx[:-1])
    )
