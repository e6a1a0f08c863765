"""Running totals, ranks and exact quantiles within groups of any size.

A window partitioned only by group would sort each group in a single task. Instead, each group is
split into contiguous slices along the sort order. Window functions run within each slice, and the
total of the preceding slices is added as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkcurves.functions.columns import alias_columns, quoted
from sparkcurves.operators.joins import lookup
from sparkcurves.operators.keys import GroupKeys, grouped
from sparkcurves.workspace import materialize

# Maximum number of values from one group that a task holds in memory at once.
MAX_GATHERED_VALUES = 10_000

# Values near a quantile are located using a log-scale histogram with buckets about 2% wide.
_BUCKETS_PER_DOUBLING = 32
# Every nonzero double has a magnitude greater than 2 to this power.
_MIN_EXPONENT = -1075


def sum_preceding(amount: str, window: WindowSpec) -> Column:
    """Sum ``amount`` over the preceding rows of an ordered window, giving 0 for the first row."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(preceding_rows), F.lit(0))


def _with_slice_key(
    rows: DataFrame, order: Sequence[str], by: Sequence[str], slices: Column | None
) -> DataFrame:
    """Add the ``_slice`` join key. It is a struct so that null group keys match in joins."""
    if slices is not None:
        return rows.withColumn("_slice", F.struct(*by, slices.alias("_number")))
    # Range boundaries are sampled, so materialize to give every consumer the same partitioning.
    slice_key = F.struct(*by, F.spark_partition_id().alias("_number"))
    return materialize(
        rows.repartitionByRange(*by, *order).withColumn("_slice", slice_key)
    )


def running_totals(
    rows: DataFrame,
    order: Sequence[str],
    amounts: Sequence[str],
    by: Sequence[str] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Add each group's exclusive running sum ``<amount>_before`` and total ``<amount>_total``.

    ``slices`` is an optional expression that must be non-decreasing along ``order`` and split the
    rows evenly. If it is omitted, the rows are range-partitioned.
    """
    by = list(map(quoted, by))
    sliced = _with_slice_key(rows, order, by, slices)
    group_window = Window.partitionBy(*[f"_slice.{key}" for key in by])
    offsets = sliced.groupBy("_slice").agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    offsets = offsets.select(
        "_slice",
        *[
            sum_preceding(name, group_window.orderBy("_slice._number")).alias(
                f"_{name}_offset"
            )
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts],
    )
    slice_window = Window.partitionBy("_slice").orderBy(*order)
    summed = sliced.withColumns(
        {f"_{name}_own": sum_preceding(name, slice_window) for name in amounts}
    )
    return summed.join(offsets, "_slice").selectExpr(
        *map(quoted, rows.columns),
        *[f"_{name}_offset + _{name}_own AS {name}_before" for name in amounts],
        *[f"{name}_total" for name in amounts],
    )


def with_position(
    rows: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Add ``pos``, the zero-based row number within the group, and the group's ``size``."""
    keys = GroupKeys(by)
    rows = keys.hide(rows).withColumn("_one", F.lit(1))
    order = list(map(keys.inside, order))
    numbered = running_totals(rows, order, ["_one"], keys.hidden, slices).drop("_one")
    return keys.reveal(
        numbered.withColumnsRenamed({"_one_before": "pos", "_one_total": "size"})
    )


@grouped
def amount_up_to(
    points: DataFrame, marks: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """For each distinct ``x`` in ``points``, sum ``amount`` over the ``marks`` at or below it."""
    amounts_by_x = (
        points.selectExpr(*by, "x", "0 AS amount", "true AS asked")
        .unionByName(marks.selectExpr(*by, "x", "amount", "false AS asked"))
        .groupBy(*by, "x")
        .agg(F.sum("amount").alias("amount"), F.bool_or("asked").alias("asked"))
    )
    totals = running_totals(amounts_by_x, ["x"], ["amount"], by).filter("asked")
    return totals.selectExpr(*by, "x", "amount_before + amount AS amount")


def compute_exact_quantiles(
    rows: DataFrame, value: str, levels: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with the named quantiles of its non-null values.

    Level ``p`` interpolates linearly at position ``p * (count - 1)`` of the sorted values.
    ``percentile`` holds all of a group's values in one task, so it is used only when a count shows
    that every group is small. If the average group is large, only the values near a quantile are
    sorted. The input is scanned up to four times and should be materialized.
    """
    keys = GroupKeys(by)
    value, by = keys.inside(value), keys.hidden
    rows = keys.hide(rows).filter(F.isnotnull(value))
    max_group_size, avg_group_size = (
        rows.groupBy(*by).count().agg(F.max("count"), F.avg("count")).first()
    )
    if (max_group_size or 0) <= MAX_GATHERED_VALUES:
        percentiles = F.percentile(value, list(levels.values()))
        quantiles = [percentiles[i].alias(name) for i, name in enumerate(levels)]
        return keys.reveal(rows.groupBy(*by).agg(*quantiles))
    if avg_group_size > MAX_GATHERED_VALUES:
        counts = _count_near_quantiles(rows, value, levels, by)
    else:
        counts = rows.groupBy(*by, value).count()
    return keys.reveal(_compute_quantiles_by_rank(counts, value, levels, by))


def _bucket(value: str) -> Column:
    """Return a log-scale bucket ID that is non-decreasing in ``value``."""
    log_magnitude = F.log2(F.abs(F.col(value).cast("double"))) - _MIN_EXPONENT
    return F.coalesce(
        F.signum(value) * F.rint(log_magnitude * _BUCKETS_PER_DOUBLING), F.lit(0.0)
    )


def _count_near_quantiles(
    rows: DataFrame, value: str, levels: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Count each distinct value in the buckets that contain a quantile or an adjacent rank.

    Every other bucket is collapsed to its minimum value, which preserves the ranks of interest.
    """
    rows = rows.select(*by, value, _bucket(value).alias("_bucket"))
    bucket_keys = [*by, "_bucket"]
    group_window = Window.partitionBy(*by)
    start_rank = sum_preceding("count", group_window.orderBy("_bucket"))
    positions = [
        (F.sum("count").over(group_window) - 1) * level for level in levels.values()
    ]
    near_flags = [
        (start_rank <= F.ceil(pos)) & (F.floor(pos) < start_rank + F.col("count"))
        for pos in positions
    ]
    buckets = materialize(
        rows.groupBy(*bucket_keys)
        .agg(F.min(value).alias(value), F.count("*").alias("count"))
        .withColumn("_is_near", F.array_contains(F.array(*near_flags), True))
    )
    near_rows = lookup(
        rows,
        buckets.filter("_is_near").select(*bucket_keys),
        bucket_keys,
        "semi",
        salt=[value],
    )
    collapsed_counts = buckets.filter("NOT _is_near").select(*by, value, "count")
    return near_rows.groupBy(*by, value).count().unionByName(collapsed_counts)


def _compute_quantiles_by_rank(
    counts: DataFrame, value: str, levels: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    value_col = F.col(value)
    rank = F.col("count_before")

    def interpolate_quantile(level: float) -> Column:
        position = F.expr("count_total - 1") * level
        lower = F.max(F.when(rank <= F.floor(position), value_col))
        upper = F.max(F.when(rank <= F.ceil(position), value_col))
        return lower + F.max(position - F.floor(position)) * (upper - lower)

    quantiles = {name: interpolate_quantile(level) for name, level in levels.items()}
    return (
        running_totals(counts, [value], ["count"], by)
        .groupBy(*by)
        .agg(*alias_columns(quantiles))
    )
