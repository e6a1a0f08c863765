"""Convert raw tables to observations, and aggregate observations into cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sparkcurves.errors import ColumnError
from sparkcurves.functions.columns import quoted
from sparkcurves.functions.numeric import is_finite, weighted_mean
from sparkcurves.operators.joins import explode_values
from sparkcurves.operators.keys import GroupKeys, grouped
from sparkcurves.operators.resampling import TEST_FOLD
from sparkcurves.workspace import materialize


def require_columns(table: DataFrame, *names: str, numeric: bool = False) -> None:
    """Raise ``ColumnError`` if a column is missing, or is non-numeric when ``numeric`` is set."""
    for name in names:
        if name not in table.columns:
            raise ColumnError(
                f"there is no column {name!r} among {', '.join(table.columns)}"
            )
        data_type = table.schema[name].dataType
        if numeric and not isinstance(data_type, NumericType):
            raise ColumnError(
                f"column {name!r} must be numeric, but is {data_type.simpleString()}"
            )


def is_complete(table: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with no null or NaN in ``columns`` (all columns by default)."""
    dtypes = dict(table.dtypes)
    names = table.columns if columns is None else columns
    conditions = [f"{quoted(name)} IS NOT NULL" for name in names]
    conditions += [
        f"NOT isnan({quoted(name)})"
        for name in names
        if dtypes[name] in ("float", "double")
    ]
    return F.expr(" AND ".join(conditions) or "true")


def to_observations(
    table: DataFrame, row_id: str, x: str, y: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``id``, ``x``, ``y`` and the ``keep`` columns from rows where x and y are finite."""
    require_columns(table, x, y, numeric=True)
    require_columns(table, row_id, *keep)
    passthrough = GroupKeys(keep)
    projected = table.selectExpr(
        f"{quoted(row_id)} AS id",
        f"double({quoted(x)}) AS x",
        f"double({quoted(y)}) AS y",
        *[
            f"{quoted(name)} AS {alias}"
            for name, alias in zip(keep, passthrough.hidden)
        ],
    )
    return passthrough.reveal(projected.filter(is_finite("x", "y")))


def unpivot_predictors(table: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Unpivot predictor columns into rows, with the name in ``predictor`` and value in ``x``."""
    require_columns(table, *predictors, numeric=True)
    id_columns = [quoted(name) for name in table.columns if name not in predictors]
    unpivoted = table.unpivot(
        id_columns, list(map(quoted, predictors)), "predictor", "x"
    )
    return unpivoted.withColumn("x", F.col("x").cast("double"))


@grouped
def to_cells(observations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate observations into one cell per group and distinct x.

    Predictions depend only on x, so cells retain everything needed for fits and squared errors.
    If the input has an ``id`` column, ``first_id`` and ``first_y`` are taken from the observation
    with the lowest ID in each cell.
    """
    first_aggs = [F.min("id").alias("first_id"), F.min_by("y", "id").alias("first_y")]
    return observations.groupBy(*by, "x").agg(
        F.count("*").alias("n"),
        F.avg("y").alias("y"),
        (F.var_pop("y") * F.count("*")).alias("ss"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        *(first_aggs if "id" in observations.columns else []),
    )


def to_singleton_cells(observations: DataFrame) -> DataFrame:
    """Treat each observation as a cell, for fits that sum over rows and allow duplicate x."""
    return observations.withColumns({"n": F.lit(1), "ss": F.lit(0.0)})


@grouped
def merge_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge finer-grained cells, such as per-fold cells, into training cells without ``ss``."""
    aggs = [F.sum("n").alias("n"), weighted_mean("y", "n").alias("y")]
    if "first_id" in cells.columns:
        aggs.append(F.min_by("first_y", "first_id").alias("first_y"))
    return cells.groupBy(*by, "x").agg(*aggs)


def _merge_cells_sql(cells: str, include_first_y: bool) -> str:
    """Build SQL that merges an array of cells into one struct, equivalent to ``merge_cells``."""
    n_sql = f"aggregate({cells}, 0L, (total, cell) -> total + cell.n)"
    y_sql = f"try_divide(aggregate({cells}, 0D, (total, cell) -> total + cell.n * cell.y), {n_sql})"
    first_y_sql = f", 'first_y', array_min({cells}).first_y" if include_first_y else ""
    return f"named_struct('n', {n_sql}, 'y', {y_sql}{first_y_sql})"


@grouped
def training_cells(
    cells: DataFrame, by: Sequence[str], held_out: Sequence[int]
) -> DataFrame:
    """Return the merged cells of the remaining training folds for each held-out ``fold``.

    Holding out ``TEST_FOLD`` merges all training folds. Only one row per group and x is
    materialized, containing the all-folds aggregate plus a leave-one-out aggregate for each fold
    that has that x. Rows are exploded per fold lazily, so a continuous predictor is not stored
    once per fold.
    """
    first_columns = ["first_id", "first_y"] if "first_id" in cells.columns else []
    other_folds_sql = (
        "transform(left_out, held -> filter(parts, part -> part.fold != held))"
    )
    merged = materialize(
        cells.filter(F.col("fold") != TEST_FOLD)
        .groupBy(*by, "x")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*first_columns, "fold", "n", "y"))
            ).alias("parts")
        )
        .withColumn("left_out", F.array_prepend("parts.fold", TEST_FOLD))
        .withColumn(
            "pools",
            F.expr(
                f"transform({other_folds_sql}, own -> {_merge_cells_sql('own', bool(first_columns))})"
            ),
        )
        .drop("parts")
    )
    training_cell = F.expr(
        "pools[int(greatest(array_position(left_out, fold) - 1, 0))]"
    )
    exploded = explode_values(merged, "fold", held_out).withColumn(
        "pool", training_cell
    )
    return exploded.select(*by, "fold", "x", "pool.*").filter("n > 0")
