"""Smoothing splines of mpg, with either a residual (RSS) budget or a curvature penalty."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.errors import NotEnoughDataError
from sparkcurves.functions.numeric import is_finite
from sparkcurves.operators.adaptive import fit_adaptive_splines
from sparkcurves.operators.curves import grid_over
from sparkcurves.operators.joins import explode_values
from sparkcurves.operators.long_splines import BLOCK_POINTS
from sparkcurves.operators.observations import unpivot_predictors, to_cells
from sparkcurves.operators.scoring import mean_squared_error
from sparkcurves.operators.smoothing import (
    BUDGET_PER_POINT,
    MIN_BUDGETED_SPLINE_POINTS,
    fit_budgeted_splines,
    fit_penalized_splines,
    fit_splines_with_df,
)
from sparkcurves.sources.tables import car_observations, read_table
from sparkcurves.workspace import materialize

PENALTY_EXPONENTS = (3, 5, 7)
# The penalty grows with the cube of the predictor's scale; weight's is about 20x horsepower's.
WEIGHT_PENALTY_EXPONENT = 9
TARGET_DEGREES_OF_FREEDOM = (4, 6, 8, 12)


def smoothing_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the smoothest spline whose RSS is at most the number of distinct horsepower values."""
    cells = materialize(to_cells(car_observations(spark, data_dir)))
    if (n_points := cells.count()) < MIN_BUDGETED_SPLINE_POINTS:
        raise NotEnoughDataError(
            f"a smoothing spline needs {MIN_BUDGETED_SPLINE_POINTS} distinct horsepower values, "
            f"found {n_points}"
        )
    fitted = fit_budgeted_splines(cells).predict(cells)
    return fitted.selectExpr("x AS horsepower", "first_y AS mpg", "fitted")


def _compute_penalized_curves(
    observations: DataFrame, exponents: Sequence[int]
) -> DataFrame:
    cells = materialize(to_cells(observations).select("x", "n", "y"))
    candidates = explode_values(cells, "log10_lambda", exponents)
    splines = fit_penalized_splines(
        candidates, F.pow(10.0, "log10_lambda"), ["log10_lambda"]
    )
    curves = splines.predict(
        explode_values(grid_over(cells), "log10_lambda", exponents)
    )
    return curves.selectExpr("log10_lambda", "grid_no", "x AS x0", "fitted")


def penalized_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit splines to all cars for three curvature penalties and evaluate them on a grid."""
    return _compute_penalized_curves(
        car_observations(spark, data_dir), PENALTY_EXPONENTS
    )


def penalized_spline_on_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a penalised spline of mpg on weight (high cardinality, one knot per value)."""
    cars = car_observations(spark, data_dir, "weight")
    return _compute_penalized_curves(cars, [WEIGHT_PENALTY_EXPONENT]).drop(
        "log10_lambda"
    )


def penalized_spline_target_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the curvature penalties that give 4, 6, 8 and 12 effective degrees of freedom."""
    cells = materialize(to_cells(car_observations(spark, data_dir)))
    candidates = explode_values(cells, "target_df", TARGET_DEGREES_OF_FREEDOM)
    splines = fit_splines_with_df(candidates, F.col("target_df"), ["target_df"])
    return (
        explode_values(spark.range(1), "target_df", TARGET_DEGREES_OF_FREEDOM)
        .join(splines.table.filter("segment = 0"), "target_df", "left")
        .join(
            mean_squared_error(splines.predict(candidates), ["target_df"]),
            "target_df",
            "left",
        )
        .selectExpr("target_df", "penalty", "mse AS train_mse")
    )


def adaptive_smoothing_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit compact splines by adding knots where residuals are largest until the RSS budget is met.

    Horsepower and the high-cardinality weight column are each fitted under two budgets: the
    estimated noise level (``budget_rule`` 'noise') and a much tighter budget of one per point
    ('unit'). Returns one row per cubic piece, where ``c0`` to ``c3`` are the coefficients in powers
    of ``x - x_from``. Fit-level statistics are repeated on every row of a fit.
    """
    cars = read_table(spark, data_dir, "cars").withColumnsRenamed(
        {"car_id": "id", "mpg": "y"}
    )
    unpivoted = unpivot_predictors(cars, ["horsepower", "weight"]).filter(
        is_finite("x", "y")
    )
    cells = explode_values(
        to_cells(unpivoted, ["predictor"]), "budget_rule", ["noise", "unit"]
    )
    keys = ["predictor", "budget_rule"]
    budget_per_point = F.when(F.col("budget_rule") == "unit", BUDGET_PER_POINT)
    pieces = fit_adaptive_splines(cells, keys, budget_per_point).pieces()
    return pieces.select(
        *keys,
        (F.col("segment") * BLOCK_POINTS + F.col("piece_no")).alias("piece_no"),
        "x_from",
        "x_to",
        *[F.get("terms", power).alias(f"c{power}") for power in range(4)],
        "n_points",
        "n_knots",
        "rss",
        "budget",
        F.expr("rss <= budget AS budget_met"),
    )
