"""Streaming kernel smoothing, with running sums kept in Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.kernel import GAUSSIAN, Kernel
from sparkcurves.operators.functional import smoothed_value_from_sums
from sparkcurves.operators.grid_sums import Grid, TimeGrid
from sparkcurves.operators.keys import grouped


@grouped
def running_curves(
    samples: DataFrame,
    by: Sequence[str],
    grid: TimeGrid,
    bandwidth: float,
    kernel: Kernel = GAUSSIAN,
) -> DataFrame:
    """Compute each group's ``smooth`` at every grid time ``t0`` from the ``n_samples`` seen so far.

    This is ``smooth_on_grid`` as a single aggregation, whose state is one row per group with two
    sums per grid time. In update mode, a micro-batch loads and emits only the groups it contains.
    Samples are pre-aggregated map-side, so a hot key shuffles only one row per task.
    """
    if not 0 < bandwidth < float("inf"):
        raise ValueError(f"the bandwidth must be positive and finite, not {bandwidth}")
    grid = Grid.of(grid)

    def kernel_weight(index: int) -> Column:
        return kernel.weight((F.col("x") - grid.point(index)) / bandwidth).alias(
            f"w{index}"
        )

    def weighted_sums(index: int) -> Column:
        sum_w = F.expr(f"sum(w{index}) AS mass")
        sum_wy = F.expr(f"sum(w{index} * y) AS total")
        return F.struct(F.lit(grid.point(index)).alias("t0"), sum_w, sum_wy)

    return (
        samples.select(*by, "y", *map(kernel_weight, range(grid.size)))
        .groupBy(*by)
        .agg(
            F.array(*map(weighted_sums, range(grid.size))).alias("by_time"),
            F.count("*").alias("n_samples"),
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
        )
        .select("*", F.inline("by_time"))
        .select(*by, "t0", "n_samples", smoothed_value_from_sums().alias("smooth"))
    )
