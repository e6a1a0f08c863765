"""Entropy balancing: find the sampling rates closest to their priors that meet per-source targets.

The rates minimise the sum of ``rate * log(rate / prior) - rate`` over the documents, subject to a
cap on every rate and to one constraint per source: its sum of ``rate * size`` equals its target
(Hainmueller, "Entropy balancing for causal effects", 2012). The solution is

    rate = min(cap, prior * exp(tilt * lever))

where ``tilt`` is the source's Lagrange multiplier and ``lever`` is the document's size. If the
entropy is summed over tokens instead, ``lever`` is always 1.

The tilts minimise the convex dual. Its gradient is a source's expected token count minus its
target, and its Hessian is diagonal, so one aggregation computes a Newton step for all sources.
The solver uses only DataFrame expressions; the driver collects just the estimated size of the
unconverged sources.
"""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.errors import ConvergenceError
from sparkcurves.operators.joins import lookup, estimate_row_bytes
from sparkcurves.workspace import materialize

# Relative and absolute convergence tolerance for a source's expected token count vs. its target.
TOLERANCE = 1e-6
MAX_STEPS = 100

_SOLVER_STATE_COLUMNS = ("source", "target", "tilt", "low", "high", "gradient")


def tilted_rate(cap: int) -> Column:
    """Return a row's capped sampling rate from its ``prior``, ``lever`` and source ``tilt``."""
    return F.least(
        F.col("prior") * F.exp(F.col("tilt") * F.col("lever")), F.lit(float(cap))
    )


def solve_tilts(cells: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """Solve for each source's ``tilt``, which is infinite if its target is 0 or reaches its limit.

    Args:
        cells: Materialised rows that each represent ``n`` documents of one ``source`` with the
            same positive ``size``, ``prior`` and ``lever``.
        targets: Materialised rows with a ``source``, its ``target`` and its ``limit``, the maximum
            number of tokens it can supply.
        cap: The maximum sampling rate.

    Raises:
        ConvergenceError: A source has not converged after ``MAX_STEPS`` iterations.
    """
    is_interior = F.expr("target > 0 AND target < limit")
    boundary_tilt = F.when(F.col("target") > 0, inf).otherwise(-inf)
    converged_df = targets.filter(~is_interior).select(
        "source", boundary_tilt.alias("tilt")
    )
    active_df = materialize(
        _initialize_tilts(_join_sources(cells, targets.filter(is_interior)))
    )
    for _ in range(MAX_STEPS):
        n_bytes = active_df.agg(F.sum(estimate_row_bytes(active_df))).first()[0]
        if not n_bytes:
            return converged_df
        updated_df = materialize(
            _newton_step(_join_sources(cells, active_df, n_bytes), cap)
        )
        converged_df = converged_df.unionByName(
            updated_df.filter("is_settled").select("source", "tilt")
        )
        active_df = updated_df.filter("NOT is_settled").select(*_SOLVER_STATE_COLUMNS)
    raise ConvergenceError(
        f"the rates of some sources did not settle in {MAX_STEPS} steps"
    )


def _join_sources(
    cells: DataFrame, sources: DataFrame, n_bytes: int | None = None
) -> DataFrame:
    return lookup(
        cells, sources, ["source"], "inner", n_bytes=n_bytes, salt=["size", "prior"]
    )


def _token_weighted_sum(value: Column) -> Column:
    """Aggregate: the sum of ``value`` over all tokens.

    Decimal addition is order-independent, which keeps the result deterministic across runs.
    """
    return F.sum((F.col("n") * F.col("size") * value).cast("decimal(38, 12)")).cast(
        "double"
    )


def _initialize_tilts(cells: DataFrame) -> DataFrame:
    """Compute each source's initial tilt and search bracket.

    The tilts that would give each individual cell the mean rate bracket the solution. The search
    starts from their weighted mean.
    """
    cell_tilt = F.log(F.col("target") / F.col("available") / F.col("prior")) / F.col(
        "lever"
    )
    return cells.groupBy("source", "target").agg(
        (
            _token_weighted_sum(cell_tilt * F.col("lever"))
            / _token_weighted_sum(F.col("lever"))
        ).alias("tilt"),
        F.min(cell_tilt).alias("low"),
        F.max(cell_tilt).alias("high"),
        F.lit(0.0).alias("gradient"),
    )


def _newton_step(cells: DataFrame, cap: int) -> DataFrame:
    """Compute the dual's gradient and Hessian at each source's tilt, and update the tilt.

    The cap makes the gradient non-smooth, so fall back to bisection if the Newton step leaves the
    bracket or the previous step overshot significantly.
    """
    rate = tilted_rate(cap)
    tilt = F.col("tilt")
    gradient = F.col("gradient")
    newton_tilt = tilt - F.try_divide("gradient", "hessian")
    has_overshot = F.coalesce(F.try_divide("gradient", "earlier") < -0.5, F.lit(False))
    is_safe_step = (
        (newton_tilt > F.col("low")) & (newton_tilt < F.col("high")) & ~has_overshot
    )
    next_tilt = F.when(F.col("is_settled"), tilt).when(is_safe_step, newton_tilt)
    return (
        cells.groupBy(
            "source", "target", "tilt", "low", "high", gradient.alias("earlier")
        )
        .agg(
            (_token_weighted_sum(rate) - F.col("target")).alias("gradient"),
            _token_weighted_sum(F.when(rate < cap, rate * F.col("lever"))).alias(
                "hessian"
            ),
        )
        .withColumns(
            {
                "low": F.when(gradient < 0, tilt).otherwise(F.col("low")),
                "high": F.when(gradient > 0, tilt).otherwise(F.col("high")),
                "is_settled": F.abs(gradient) <= (F.col("target") + 1) * TOLERANCE,
            }
        )
        .withColumn("tilt", next_tilt.otherwise(F.expr("(low + high) / 2")))
        .select(*_SOLVER_STATE_COLUMNS, "is_settled")
    )
