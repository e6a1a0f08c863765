"""Functional data analysis: estimate curves on a common grid from irregular samples.

*Samples* are observations whose ``x`` is the sampling time, and *deliveries* are samples that may
contain duplicates. A kernel-weighted mean (Nadaraya-Watson) of one unit's samples estimates that
unit's curve; over all samples pooled, it estimates the mean function. A *grid* is a ``range`` of
integer times, or any ``Grid``.

Both estimators accept any ``Kernel``. Polynomial kernels are summed exactly from moments. The
Gaussian kernel weights a unit's samples individually, and uses a series expansion for pooled
samples (see the ``grid_sums`` module).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.basis import grid_point
from sparkcurves.functions.columns import alias_columns, typed_literal
from sparkcurves.functions.kernel import GAUSSIAN, Kernel, scaled_distance, silverman
from sparkcurves.functions.numeric import clamp
from sparkcurves.numerics.normal_equations import CurvaturePenalty
from sparkcurves.operators.curves import GRID_SIZE, with_grid
from sparkcurves.operators.designs import with_fixed_design
from sparkcurves.operators.grid_sums import (
    SALT_COLUMN,
    Grid,
    TimeGrid,
    compute_grid_sums,
    grid_sum_merge_aggregates,
    explode_nearby_grid_points,
)
from sparkcurves.operators.joins import SkewSalter, attach, join_null_safe, lookup
from sparkcurves.operators.keys import grouped
from sparkcurves.operators.least_squares import LeastSquares
from sparkcurves.operators.observations import to_singleton_cells, to_cells
from sparkcurves.workspace import (
    get_parallelism,
    materialize,
    materialize_with_metrics,
    spread,
)

# Approximate limit on samples per task, since a task holds the sums of all groups in its partition.
MAX_GATHERED_SAMPLES = 125_000

# Flags the rows of hot groups, which were salted across multiple partitions.
IS_HOT_COLUMN = "_is_hot_group"


@grouped
def gather_groups(
    samples: DataFrame, by: Sequence[str], traffic: DataFrame | None = None
) -> DataFrame:
    """Repartition samples by group, salting hot groups across as many partitions as they need.

    Each sample is later exploded to dozens of grid points. With its group co-located, those rows
    are aggregated within the partition, so this one shuffle of narrow rows avoids a much larger
    one. If given, ``traffic`` is scanned instead of the samples to detect hot groups.

    Adds ``IS_HOT_COLUMN``, which flags the groups that were split, and ``SALT_COLUMN``, which holds
    the salt. Smoothing relies on the flag, so drop it before adding rows or changing keys. Spark
    loses the partitioning of materialized rows, so materialize samples before this call, not after.
    """
    salter = SkewSalter(samples if traffic is None else traffic, by)
    samples = samples.withColumn(SALT_COLUMN, salter.pick("id"))

    def repartition_and_flag(df: DataFrame, n_rows: int, is_hot: bool) -> DataFrame:
        partitioned = spread(
            df, *by, SALT_COLUMN, min_tasks=math.ceil(n_rows / MAX_GATHERED_SAMPLES)
        )
        return partitioned.withColumn(IS_HOT_COLUMN, F.lit(is_hot)).withMetadata(
            IS_HOT_COLUMN, {"by": list(by)}
        )

    if not salter.n_split_rows:
        return repartition_and_flag(samples, salter.n_rows, is_hot=False)
    is_split = salter.is_split()
    n_hot = salter.n_split_rows
    unsplit_df = repartition_and_flag(
        samples.filter(~is_split), salter.n_rows - n_hot, is_hot=False
    )
    hot_df = repartition_and_flag(samples.filter(is_split), n_hot, is_hot=True)
    # A union keeps its first input's aliases; re-aliasing keeps the upstream shuffle reusable.
    return unsplit_df.toDF(*unsplit_df.columns).unionByName(hot_df)


def _estimate_with_skew_handling(
    samples: DataFrame,
    by: Sequence[str],
    estimate: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Apply ``estimate`` per group, reshuffling only hot groups after ``gather_groups``.

    Every other group has a single salt value. Adding the salt to its grouping keys lets Spark reuse
    the existing partitioning.
    """
    if (
        not by
        or IS_HOT_COLUMN not in samples.columns
        or samples.schema[IS_HOT_COLUMN].metadata != {"by": by}
    ):
        return estimate(samples, by)
    unsplit_df = estimate(
        samples.filter(~F.col(IS_HOT_COLUMN)).drop(IS_HOT_COLUMN), [*by, SALT_COLUMN]
    )
    return unsplit_df.drop(SALT_COLUMN).unionByName(
        estimate(samples.filter(IS_HOT_COLUMN).drop(IS_HOT_COLUMN), by)
    )


def deduplicate_samples(
    deliveries: DataFrame, gather_by: Sequence[str] = ()
) -> DataFrame:
    """Remove duplicate samples. Map-side aggregation handles any number of duplicates."""
    samples = deliveries.distinct()
    return (
        gather_groups(samples, gather_by, traffic=deliveries) if gather_by else samples
    )


@grouped
def kernel_sums(
    samples: DataFrame,
    by: Sequence[str],
    grid: TimeGrid,
    bandwidth: float,
    kernel: Kernel = GAUSSIAN,
) -> DataFrame:
    """Return the ``compute_grid_sums`` result per group and grid time ``t0`` near its samples."""
    time_grid = Grid.of(grid)

    def compute_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return compute_grid_sums(
            to_singleton_cells(df), keys, time_grid, bandwidth, kernel
        )

    sums = _estimate_with_skew_handling(samples, by, compute_sums)
    return sums.select(
        *by, time_grid.point(F.col("grid_no")).alias("t0"), *grid_sum_merge_aggregates()
    )


def smoothed_value_from_sums() -> Column:
    """Return the weighted mean from ``kernel_sums``.

    It is clamped so that rounding error cannot push it outside the range of the averaged values.
    """
    return clamp(F.try_divide("total", "mass"), "min_y", "max_y")


def grid_to_array(grid: TimeGrid) -> Column:
    """Return the grid times as an array literal."""
    grid = Grid.of(grid)
    times = list(map(grid.point, range(grid.size)))
    return typed_literal(
        times, "array<int>" if isinstance(times[0], int) else "array<double>"
    )


@grouped
def fill_grid(sums: DataFrame, by: Sequence[str], grid: TimeGrid) -> DataFrame:
    """Densify ``kernel_sums`` to all grid times, with each group's ``n_samples`` and ``smooth``."""
    per_time_cols = ("n_support", "mass", "total")
    sums_by_time = F.map_from_entries(
        F.collect_list(F.struct("t0", F.struct(*per_time_cols)))
    )
    group_aggs = {
        name: agg
        for name, agg in grid_sum_merge_aggregates().items()
        if name not in per_time_cols
    }
    return (
        sums.groupBy(*by)
        .agg(sums_by_time.alias("by_time"), *alias_columns(group_aggs))
        .withColumn("t0", F.explode(grid_to_array(grid)))
        .withColumn("here", F.try_element_at("by_time", "t0"))
        .select(*by, "t0", *group_aggs, "here.*")
        .fillna(0, subset=per_time_cols)
        .withColumn("smooth", smoothed_value_from_sums())
    )


@grouped
def smooth_on_grid(
    samples: DataFrame,
    by: Sequence[str],
    grid: TimeGrid,
    bandwidth: float,
    kernel: Kernel = GAUSSIAN,
) -> DataFrame:
    """Return each group's ``smooth`` at every grid time ``t0``.

    The value is null where no sample lies within the kernel's support.
    """

    def smooth_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return fill_grid(kernel_sums(df, keys, grid, bandwidth, kernel), keys, grid)

    return _estimate_with_skew_handling(samples, by, smooth_groups)


@grouped
def curves_and_mean(
    samples: DataFrame,
    by: Sequence[str],
    grid: TimeGrid,
    bandwidth: float,
    pooled_bandwidth: float,
    kernel: Kernel = GAUSSIAN,
) -> DataFrame:
    """Return ``smooth_on_grid`` for each group and for all samples pooled.

    Pooled rows have null keys and ``is_pooled`` set to true. The samples are read twice. If they
    come from ``gather_groups``, both passes reuse its shuffle.
    """
    group_curves = smooth_on_grid(samples, by, grid, bandwidth, kernel).withColumn(
        "is_pooled", F.lit(False)
    )
    # Every task emits a full set of pooled bins, so coalesce small partitions first.
    coalesced = samples.coalesce(get_parallelism(samples.sparkSession))
    pooled_curve = smooth_on_grid(
        coalesced, [], grid, pooled_bandwidth, _get_pooling_kernel(kernel)
    )
    return group_curves.unionByName(
        pooled_curve.withColumn("is_pooled", F.lit(True)), allowMissingColumns=True
    )


def _get_pooling_kernel(kernel: Kernel) -> Kernel:
    return kernel.expanded() if kernel == GAUSSIAN else kernel


@grouped
def spline_on_grid(
    deliveries: DataFrame,
    by: Sequence[str],
    grid: TimeGrid,
    breaks: Sequence[float],
    penalty: float,
) -> DataFrame:
    """Fit a curvature-penalised cubic spline per group and evaluate it on the grid.

    Returns ``fitted`` at the grid times within the group's observed time range. ``breaks`` holds
    the endpoints of the penalised interval, with the knots in between. A group needs at least two
    distinct times.
    """
    start, *knots, end = breaks
    time_ranges = deliveries.groupBy(*by).agg(
        F.min("x").alias("first"), F.max("x").alias("last")
    )
    time_ranges = materialize(time_ranges.filter("first < last"))
    # Extending the end pieces over out-of-range samples keeps the sums precise, with the same fit.
    out_of_range = time_ranges.filter((F.col("first") < start) | (F.col("last") > end))
    cells = to_singleton_cells(deduplicate_samples(deliveries, by))
    cells = with_fixed_design(
        lookup(cells, out_of_range, by, traffic=deliveries), breaks
    )
    cells = cells.withColumns(
        {"lo": F.least("lo", "first"), "hi": F.greatest("hi", "last")}
    )
    splines = LeastSquares(
        by, 3, len(knots), CurvaturePenalty(penalty, start, end)
    ).fit(cells)

    splines = replace(
        splines, table=join_null_safe(splines.table, time_ranges, by, "inner")
    )
    times_in_range = F.filter(
        grid_to_array(grid), lambda t0: t0.between(F.col("first"), F.col("last"))
    )
    return splines.at(times_in_range).withColumnRenamed("x", "t0")


def _range_and_bandwidth_aggregates(kernel: Kernel) -> list[Column]:
    default_bandwidth = silverman("x", "n") * kernel.rule_factor
    return alias_columns({"lo": F.min("x"), "hi": F.max("x"), "h": default_bandwidth})


def compute_grid_weights(
    cells: DataFrame, size: int = GRID_SIZE, kernel: Kernel = GAUSSIAN
) -> DataFrame:
    """Pair each cell with the grid points ``x0`` within the kernel's support.

    Uses the rule-of-thumb bandwidth. The grid spans the cells' range, and ``kernel_weight`` is the
    weight of a single observation.
    """
    cells_with_range = attach(
        spread(cells, "x"), cells.agg(*_range_and_bandwidth_aggregates(kernel))
    )
    return (
        explode_nearby_grid_points(
            cells_with_range,
            F.col("lo"),
            F.expr("hi - lo") / (size - 1),
            size,
            kernel.reach,
        )
        .withColumn("x0", grid_point("lo", "hi", "grid_no", size))
        .withColumn("kernel_weight", kernel.weight(scaled_distance("x", "x0", "h")))
        .filter("kernel_weight > 0")
        .drop("copy", "lo", "hi")
    )


def compute_pooled_mean(
    samples: DataFrame,
    size: int = GRID_SIZE,
    kernel: Kernel = GAUSSIAN,
    bandwidth: float | None = None,
) -> DataFrame:
    """Return the pooled ``smooth`` at each ``grid_no`` and ``x`` of a grid over the samples' range.

    The bandwidth ``h`` defaults to the kernel's rule of thumb. The smoothed value is null if that
    is 0, or where no sample lies within the kernel's support.
    """
    cells = to_cells(samples).select("x", "n", "y")
    cells, lo, hi, default_bandwidth = materialize_with_metrics(
        cells, *_range_and_bandwidth_aggregates(kernel)
    )
    h = default_bandwidth if bandwidth is None else bandwidth
    grid_params = {"lo": lo, "hi": hi, "h": h}
    param_cols = alias_columns(
        {name: F.lit(value).cast("double") for name, value in grid_params.items()}
    )
    points = with_grid(
        samples.sparkSession.range(1, numPartitions=1).select(param_cols), size
    )
    if lo == hi:
        mean = F.when(F.col("h") > 0, F.col("smooth"))
        return attach(points, cells.selectExpr("y AS smooth")).withColumn(
            "smooth", mean
        )
    sums = compute_grid_sums(
        cells, [], Grid.spanning(lo, hi, size), h, _get_pooling_kernel(kernel)
    )
    per_grid_point = sums.select("grid_no", smoothed_value_from_sums().alias("smooth"))
    return points.join(F.broadcast(per_grid_point), "grid_no", "left")


@grouped
def distance_from_pooled_mean(
    samples: DataFrame,
    by: Sequence[str],
    grid: TimeGrid,
    bandwidth: float,
    kernel: Kernel = GAUSSIAN,
) -> DataFrame:
    """Return the RMS and maximum distance between each group's curve and the pooled curve.

    Only grid times at which the group has a smoothed value are compared.
    """
    sums = materialize(kernel_sums(samples, by, grid, bandwidth, kernel))
    pooled_sums = sums.groupBy("t0").agg(*alias_columns(grid_sum_merge_aggregates()))
    per_grid_time = pooled_sums.select("t0", smoothed_value_from_sums().alias("pooled"))
    return (
        sums.join(F.broadcast(per_grid_time), "t0")
        .withColumn("gap", F.abs(smoothed_value_from_sums() - F.col("pooled")))
        .groupBy(*by)
        .agg(
            F.count("gap").alias("n_points"),
            F.expr("least(sqrt(avg(gap * gap)), max(gap)) AS rms_gap"),
            F.max("gap").alias("max_gap"),
        )
    )
