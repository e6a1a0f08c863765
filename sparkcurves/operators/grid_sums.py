"""Compute the sums for kernel-weighted means on an evenly spaced grid, entirely in the JVM.

The strategy depends only on the kernel, never on the data.

* If the kernel has an expansion, the axis is split at the grid points and at the edges of their
  support. Each resulting *bin* is entirely inside or outside any point's support, so its samples
  are aggregated map-side into a few moments, and only bins are paired with grid points. The cost
  per sample is then independent of the bandwidth and the grid.
* Otherwise every sample is weighted individually for each grid point within the kernel's support.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.columns import alias_columns
from sparkcurves.functions.kernel import Kernel

# Rows already partitioned by their group keys and this column are binned without another shuffle.
SALT_COLUMN = "_group_lane"

# Search slightly beyond the kernel's support, so that rounding error never drops a grid point.
_SEARCH_MARGIN = 1.000001
# Maximum bin width as a fraction of the support radius. Keeps the series short on a coarse grid.
_MAX_BIN_WIDTH = 1 / 32


class Grid(NamedTuple):
    """An evenly spaced grid of ``size`` points with a positive ``step``."""

    start: float
    step: float
    size: int

    @classmethod
    def of(cls, times: Self | range) -> Self:
        """Return a validated grid from an existing grid or a range of integer times."""
        grid = (
            cls(times.start, times.step, len(times))
            if isinstance(times, range)
            else times
        )
        if not (grid.size > 0 and grid.step > 0):
            raise ValueError(f"a grid needs ascending times, not {times}")
        return grid

    @classmethod
    def spanning(cls, lo: float, hi: float, size: int) -> Self:
        """Return ``size`` points from ``lo`` to ``hi``, or a single point if they are equal."""
        return (
            cls(lo, (hi - lo) / (size - 1), size)
            if lo < hi and size > 1
            else cls(lo, 1.0, 1)
        )

    def point(self, index: Column | int) -> Column | float:
        """Return the position of the point at ``index``, extrapolating beyond either end."""
        return index * self.step + self.start


TimeGrid = Grid | range


def explode_nearby_grid_points(
    df: DataFrame,
    start: Column | float,
    step: Column | float,
    size: int,
    support_radius: float,
) -> DataFrame:
    """Emit one row per ``grid_no`` within ``support_radius`` bandwidths ``h`` of each input row.

    Every input row is emitted at least once, with ``copy`` 0.
    """

    def grid_position(n_bandwidths: float) -> Column:
        steps = F.try_divide(
            F.col("x") + F.col("h") * n_bandwidths - start, F.lit(step)
        )
        return _clamp(steps, 0, size - 1)

    first = F.ceil(grid_position(-support_radius * _SEARCH_MARGIN)).cast("int")
    last = F.greatest(
        F.floor(grid_position(support_radius * _SEARCH_MARGIN)).cast("int"), first
    )
    return df.select(
        "*", F.posexplode(F.sequence(first, last)).alias("copy", "grid_no")
    )


def compute_grid_sums(
    cells: DataFrame, keys: Sequence[str], grid: Grid, bandwidth: float, kernel: Kernel
) -> DataFrame:
    """Compute kernel-weighted sums per group and ``grid_no`` near any of the group's cells.

    ``mass`` is the sum of the weights and ``total`` is the weighted sum of y. ``n_support`` counts
    the samples with a nonzero weight, and ``min_y`` and ``max_y`` bound their responses. Each
    sample counts towards ``n_samples`` at exactly one grid point, even if outside its support.
    """
    if not 0 < bandwidth < float("inf"):
        raise ValueError(f"the bandwidth must be positive and finite, not {bandwidth}")
    # A small group has more bins than samples, so only its per-grid-point sums should be shuffled.
    partition_keys = (
        [*keys, SALT_COLUMN]
        if keys and SALT_COLUMN in cells.columns and SALT_COLUMN not in keys
        else keys
    )
    contributions = (
        _compute_bin_contributions if kernel.expansion else _compute_cell_contributions
    )(
        cells.select(*partition_keys, "x", "n", "y"),
        partition_keys,
        grid,
        float(bandwidth),
        kernel,
    )
    return contributions.groupBy(*keys, "grid_no").agg(
        *alias_columns(grid_sum_merge_aggregates())
    )


def grid_sum_merge_aggregates() -> dict[str, Column]:
    """Return aggregates that merge ``compute_grid_sums`` results from several sets of samples."""
    sum_aggs = {
        name: F.sum(name) for name in ("n_samples", "n_support", "mass", "total")
    }
    return sum_aggs | {"min_y": F.min("min_y"), "max_y": F.max("max_y")}


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def _compute_cell_contributions(
    cells: DataFrame, keys: Sequence[str], grid: Grid, bandwidth: float, kernel: Kernel
) -> DataFrame:
    return (
        explode_nearby_grid_points(
            cells.withColumn("h", F.lit(bandwidth)), *grid, kernel.reach
        )
        .withColumn("distance", (F.col("x") - grid.point(F.col("grid_no"))) / bandwidth)
        .withColumn("w", kernel.weight(F.col("distance")))
        .selectExpr(
            *keys,
            "grid_no",
            "IF(copy = 0, n, 0) AS n_samples",
            "IF(w > 0, n, 0) AS n_support",
            "n * w AS mass",
            "n * w * y AS total",
            "y AS min_y",
            "y AS max_y",
        )
    )


def _assign_bins(
    cells: DataFrame, grid: Grid, bandwidth: float, kernel: Kernel
) -> DataFrame:
    """Emit each cell once per ``side``, with the ``near`` and ``far`` grid points in its support.

    The distance to the far point is decomposed into the bin's ``anchor`` and the cell's ``offset``.
    The support check applies the same predicate to the same value as per-sample weighting does.
    """
    x = F.col("x")
    side = F.col("side")
    bin_width = kernel.reach * _MAX_BIN_WIDTH
    padding = 2 * kernel.reach * bandwidth + grid.step

    def distance_to(index: Column) -> Column:
        return side * (grid.point(index) - x) / bandwidth

    edge = F.rint(
        (x + side * (kernel.reach * bandwidth) - grid.start) / grid.step
    ).cast("long")
    is_covered = kernel.covers(distance_to(F.col("edge")))
    slack = kernel.reach - F.col("distance")
    return (
        cells.withColumn(
            "x", _clamp(x, grid.start - padding, grid.point(grid.size) + padding)
        )
        .withColumn("side", F.explode(F.lit([-1, 1])))
        .withColumns({"edge": edge, "before": F.floor((x - grid.start) / grid.step)})
        .withColumns(
            {
                "near": F.expr("before + IF(side > 0, 1, 0)"),
                "far": F.col("edge") - F.when(is_covered, 0).otherwise(side),
            }
        )
        .withColumn("distance", distance_to(F.col("far")))
        .withColumn("anchor", kernel.reach - F.floor(slack / bin_width) * bin_width)
        .withColumn("offset", F.expr("distance - anchor"))
    )


def _compute_bin_contributions(
    cells: DataFrame, keys: Sequence[str], grid: Grid, bandwidth: float, kernel: Kernel
) -> DataFrame:
    expansion = kernel.expansion
    scaled_step = grid.step / bandwidth
    n_terms = expansion.n_terms(min(scaled_step, kernel.reach * _MAX_BIN_WIDTH))
    features = expansion.features(F.col("offset"), n_terms)
    measures = {"mass": F.col("n"), "total": F.col("n") * F.col("y")}
    moments = {
        f"{name}{order}": F.sum(measure * feature)
        for name, measure in measures.items()
        for order, feature in enumerate(features)
    }
    bins = (
        _assign_bins(cells, grid, bandwidth, kernel)
        .groupBy(*keys, "side", "near", "far", "anchor")
        .agg(
            *alias_columns(
                {"n": F.sum("n"), "min_y": F.min("y"), "max_y": F.max("y")} | moments
            )
        )
    )

    index_bounds = [
        _clamp(F.col(bound), 0, grid.size - 1).cast("int") for bound in ("near", "far")
    ]
    in_support = F.expr("side * (grid_no - near) >= 0 AND side * (far - grid_no) >= 0")

    def weighted_sum(name: str) -> Column:
        moment_cols = [F.col(f"{name}{order}") for order in range(n_terms)]
        return F.when(
            in_support, expansion.weighted(F.col("distance"), moment_cols)
        ).otherwise(0.0)

    return (
        bins.select(
            "*", F.posexplode(F.sequence(*index_bounds)).alias("copy", "grid_no")
        )
        .withColumn(
            "distance", F.col("anchor") - F.expr("abs(far - grid_no)") * scaled_step
        )
        .select(
            *keys,
            "grid_no",
            F.expr("IF(copy = 0 AND side > 0, n, 0) AS n_samples"),
            F.when(in_support, F.col("n")).otherwise(0).alias("n_support"),
            *[weighted_sum(name).alias(name) for name in measures],
            "min_y",
            "max_y",
        )
    )
