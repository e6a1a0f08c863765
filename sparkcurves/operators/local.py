"""Local polynomial regression of degree 0 to 2 with a Gaussian kernel.

The caller selects one of two methods; the choice is never made automatically from the data size.

* 'exact' fits each point from the cells within its kernel support (see ``point_fits``). Its cost
  scales with the product of the distinct x counts of the points and the cells, which suits a
  low-cardinality predictor.
* 'approximate' compresses dense regions of a continuous predictor (see ``stretches``). Its cost
  scales with the sum of those counts. Fits differ from the exact ones at about the seventh digit,
  and by at most 1e-5.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.functions.columns import quoted
from sparkcurves.functions.kernel import GAUSSIAN_CUTOFF, silverman
from sparkcurves.functions.numeric import is_finite
from sparkcurves.operators.joins import (
    attach,
    attach_bounded,
    attach_materialized,
    join_null_safe,
    lookup,
    estimate_row_bytes,
    materialize_with_size,
)
from sparkcurves.operators.keys import GroupKeys, grouped
from sparkcurves.operators.ordering import amount_up_to
from sparkcurves.operators.point_fits import MAX_DEGREE, PointFitter
from sparkcurves.operators.stretches import to_sources, interpolate, compress_dense_bins
from sparkcurves.sources.publishing import publish, read_published
from sparkcurves.workspace import materialize, materialize_with_metrics

Method = Literal["exact", "approximate"]
LOCAL_METHODS = get_args(Method)

# Each source row is replicated to three tiles for the join. Its total size is then at most
# _SOURCE_BYTES_FACTOR times that of its group's summary row.
_NEIGHBOR_TILES = 3
_SOURCE_BYTES_FACTOR = 11


@grouped
def bandwidths(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the bandwidth ``h`` for each group using Silverman's rule of thumb."""
    return cells.groupBy(*by).agg(silverman("x", "n").alias("h"))


def _with_approximate_fits(points: DataFrame, fitter: PointFitter) -> DataFrame:
    """Add fits computed from compressed sources, interpolating between nodes where it is safe."""
    compressed, compressed_bytes = materialize_with_size(
        compress_dense_bins(fitter.exact, fitter.keys)
    )
    by, join_keys = fitter.keys, [*fitter.keys, "x"]
    fit_columns = [
        "kernel_mass",
        *[f"fit{degree}" for degree in range(fitter.degree + 1)],
    ]
    nodes = compressed.filter("node IS NOT NULL").withColumnRenamed("at", "x")
    node_fits, n_bytes = fitter.fit(
        nodes, compressed, _NEIGHBOR_TILES * compressed_bytes
    )
    interpolated = interpolate(
        points, lookup(nodes, node_fits, join_keys, n_bytes=n_bytes), by, fit_columns
    )

    remaining = interpolated.filter("NOT interpolated")
    direct_fits, n_bytes = fitter.fit(
        remaining, compressed, _NEIGHBOR_TILES * compressed_bytes
    )
    direct_fits = direct_fits.select(*join_keys, F.struct(*fit_columns).alias("own"))
    return (
        lookup(interpolated, direct_fits, join_keys, traffic=points, n_bytes=n_bytes)
        .withColumns({name: F.coalesce(name, f"own.{name}") for name in fit_columns})
        .drop("own", "interpolated")
    )


def _count_support(points: DataFrame, cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_support`` per distinct x from cumulative counts at the kernel support bounds."""
    x = F.col("x")
    radius = F.col("h") * GAUSSIAN_CUTOFF
    distinct_points = points.filter(is_finite("x")).select(*by, "x", "h").distinct()
    bounds = materialize(
        distinct_points.withColumns({"lower": x - radius, "upper": x + radius})
    )
    query_points = bounds.select(*by, F.explode(F.array("lower", "upper")).alias("x"))
    counts = materialize(
        amount_up_to(query_points, cells.withColumnRenamed("n", "amount"), by)
    )
    for bound in ("lower", "upper"):
        bound_counts = counts.withColumnsRenamed({"x": bound, "amount": f"n_{bound}"})
        bounds = join_null_safe(bounds, bound_counts, [*by, bound])
    return bounds.selectExpr(*by, "x", "n_upper - n_lower AS n_support")


def with_local_fits(
    points: DataFrame,
    cells: DataFrame,
    by: Sequence[str] = (),
    degree: int = 1,
    bandwidth: Column | None = None,
    count_support: bool = False,
    method: Method = "exact",
) -> DataFrame:
    """Add ``fit0`` through ``fit<degree>``, the local polynomial estimates at each point's x.

    A fit is null if the bandwidth is 0, or if the number of distinct x values within the kernel
    support does not exceed its degree. ``kernel_mass`` is the total weight of the observations
    within the support.

    Args:
        points: Rows with ``x`` and the group keys. Scanned more than once.
        cells: Materialized training cells, one per group and x.
        by: Group key columns. Each group is fitted independently on its own cells.
        degree: Highest degree to fit, from 0 to 2.
        bandwidth: Aggregate expression over a group's cells. Defaults to Silverman's rule.
        count_support: Whether to add ``n_support``, the observation count within the support.
        method: 'exact', or 'approximate' for a continuous predictor.
    """
    if method not in LOCAL_METHODS:
        raise ValueError(
            f"the local method must be one of {', '.join(LOCAL_METHODS)}, not {method!r}"
        )
    if degree not in range(MAX_DEGREE + 1):
        raise ValueError(f"the local degree must be 0, 1 or 2, not {degree}")
    # Alias the points' pass-through columns too, so they cannot collide with internal columns.
    x_col, n_col = map(GroupKeys(by).outside, ["x", "n"])
    keys = GroupKeys(
        list(dict.fromkeys([*by, *(name for name in points.columns if name != x_col)]))
    )
    aliased_keys = [F.col(quoted(key)).alias(keys.inside(key)) for key in by]
    bandwidth = (
        silverman(x_col, n_col) if bandwidth is None else bandwidth.cast("double")
    )
    groups = cells.groupBy(*aliased_keys).agg(
        bandwidth.alias("h"), F.count("*").alias("size")
    )
    points, cells, by = (
        keys.hide(points),
        GroupKeys(by).hide(cells),
        keys.hidden[: len(by)],
    )
    row_bytes = estimate_row_bytes(groups)
    size_metrics = F.sum(row_bytes), F.sum(
        row_bytes * F.col("size") * _SOURCE_BYTES_FACTOR
    )
    groups, groups_bytes, sources_bytes = materialize_with_metrics(
        groups, *size_metrics
    )

    group_bandwidths = groups.drop("size")
    cells = cells.select(*by, "x", "n", "y")
    points_with_h = attach_materialized(points, group_bandwidths, by, groups_bytes)
    exact_sources = to_sources(
        attach_materialized(cells, group_bandwidths, by, groups_bytes), by
    )
    fitter = PointFitter(exact_sources, by, degree)
    if method == "exact":
        fits, n_bytes = fitter.fit(points_with_h, exact_sources, sources_bytes)
        fitted = lookup(points, fits, [*by, "x"], n_bytes=n_bytes)
    else:
        fitted = _with_approximate_fits(points_with_h, fitter).drop("h")
        if count_support:
            fitted = attach(
                fitted, _count_support(points_with_h, cells, by), [*by, "x"]
            )
    fitted = (
        fitted.fillna({"n_support": 0}) if count_support else fitted.drop("n_support")
    )
    return keys.reveal(fitted)


def unpivot_degrees(fits: DataFrame, degrees: Sequence[int]) -> DataFrame:
    """Unpivot ``with_local_fits`` output into one row per ``degree``, with a ``fitted`` value."""
    pairs = [column for degree in degrees for column in (F.lit(degree), f"fit{degree}")]
    return fits.select(
        "*", F.stack(F.lit(len(degrees)), *pairs).alias("degree", "fitted")
    )


@dataclass(frozen=True)
class LocalModel:
    """A per-group local regression model, stored as training cells with ``h`` and ``degree``.

    ``method`` is saved with the model so that predictions are the same after loading.
    ``few_groups`` indicates that the group count is bounded by a parameter rather than by the data.
    """

    table: DataFrame
    by: Sequence[str] = ()
    max_degree: int = 2
    method: Method = "exact"
    few_groups: bool = False

    @classmethod
    @grouped
    def fit(
        cls,
        cells: DataFrame,
        degree: int = 1,
        by: Sequence[str] = (),
        method: Method = "exact",
    ) -> Self:
        """Materialize the training cells and join each group's rule-of-thumb bandwidth to them."""
        cells = materialize(
            cells.select(*by, "x", "n", "y", F.lit(degree).alias("degree"))
        )
        return cls(attach(cells, bandwidths(cells, by), by), by, degree, method)

    def save(self, path: str) -> Self:
        """Publish the model table and return a model backed by the saved copy."""
        table_with_method = self.table.withColumn(
            GroupKeys(self.by).outside("method"), F.lit(self.method)
        )
        return replace(self, table=publish(table_with_method, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str, by: Sequence[str] = ()) -> Self:
        """Load the model most recently saved to ``path``."""
        table = read_published(spark, path)
        degree, method = (
            GroupKeys(by).hide(table).agg(F.max("degree"), F.max("method")).first()
        )
        return cls(table, by, degree or 0, method or "exact")

    @grouped
    def predict(self, points: DataFrame, output: str = "fitted") -> DataFrame:
        """Add the prediction at each point's ``x``, evaluating each distinct x only once."""
        bandwidth = F.max("h")
        fits = with_local_fits(
            points, self.table, self.by, self.max_degree, bandwidth, method=self.method
        )
        degrees = self.table.groupBy(*self.by).agg(F.max("degree").alias("_degree"))
        resolve_name = GroupKeys(points.columns).outside
        fit_columns = [
            resolve_name(f"fit{degree}") for degree in range(self.max_degree + 1)
        ]
        return (
            (attach_bounded if self.few_groups else attach)(fits, degrees, self.by)
            .withColumn(output, F.get(F.array(*fit_columns), "_degree"))
            .drop("_degree", resolve_name("kernel_mass"), *fit_columns)
        )
