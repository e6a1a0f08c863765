"""Hyperparameter and predictor selection by cross-validation on all cars, with no test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.functions.numeric import is_finite
from sparkcurves.operators.designs import explode_knot_counts, with_range
from sparkcurves.operators.fold_cells import build_fold_cells
from sparkcurves.operators.joins import attach
from sparkcurves.operators.least_squares import LeastSquares
from sparkcurves.operators.observations import unpivot_predictors, to_cells
from sparkcurves.operators.resampling import with_folds
from sparkcurves.operators.scoring import sort_key_from_list, mark_best
from sparkcurves.operators.study import KNOT_COUNTS, LOCAL_DEGREES
from sparkcurves.operators.tuning import (
    cross_validate,
    select_knots_by_leave_one_out,
    select_local_setting,
    select_penalty,
    select_polynomial_degree,
    select_spec,
)
from sparkcurves.plans import DEFAULT_KNOT_COUNT
from sparkcurves.sources.tables import car_observations, read_table
from sparkcurves.workspace import materialize

POLYNOMIAL_DEGREES = range(1, 7)
PENALTY_EXPONENTS = range(2, 9)
BANDWIDTH_MULTIPLIERS = (0.5, 1.0, 2.0, 4.0)
SCREENED_PREDICTORS = ("horsepower", "weight", "displacement", "acceleration")


def _load_fold_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_fold_cells(car_observations(spark, data_dir))


def cross_validate_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate analyst-defined spline specs with arbitrary knots and degree up to three."""
    return select_spec(
        _load_fold_cells(spark, data_dir), read_table(spark, data_dir, "spline_specs")
    )


def cv_select_polynomial_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best polynomial degree and the lowest degree with comparable error."""
    return select_polynomial_degree(
        _load_fold_cells(spark, data_dir), POLYNOMIAL_DEGREES
    )


def cv_select_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly tune the local regression degree and the rule-of-thumb bandwidth multiplier."""
    scores = select_local_setting(
        _load_fold_cells(spark, data_dir), (0, 1, 2), BANDWIDTH_MULTIPLIERS
    )
    return scores.select("degree", "multiplier", "n_scored", "cv_mse", "is_best")


def approx_cv_local_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the local regression degree for weight, which is too high-cardinality to fit exactly."""
    cells = build_fold_cells(car_observations(spark, data_dir, "weight"))
    cells = cells.select("fold", "x", "n", "y", "ss")
    car_count = cells.agg(F.sum("n").alias("n_cars"))
    scores = attach(
        select_local_setting(cells, LOCAL_DEGREES, method="approximate"), car_count
    )
    return scores.select("degree", "n_cars", "cv_mse", "is_best")


def cv_select_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the curvature penalty of a smoothing spline."""
    scores = select_penalty(_load_fold_cells(spark, data_dir), PENALTY_EXPONENTS)
    return scores.select("log10_lambda", "cv_mse", "is_best")


def leave_one_out_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the knot count by leave-one-out error, which is independent of seeds and folds."""
    cells = materialize(to_cells(car_observations(spark, data_dir)))
    return select_knots_by_leave_one_out(cells, KNOT_COUNTS)


def predictor_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the predictor whose univariate spline best predicts mpg, on cars that have all four."""
    cars = read_table(spark, data_dir, "cars").filter(
        is_finite("mpg", *SCREENED_PREDICTORS)
    )
    cars = with_folds(cars.selectExpr("car_id AS id", "mpg AS y", *SCREENED_PREDICTORS))
    cells = to_cells(
        unpivot_predictors(cars, SCREENED_PREDICTORS), ["predictor", "fold"]
    )
    cells = materialize(cells.select("predictor", "fold", "x", "n", "y", "ss"))
    design_df = explode_knot_counts(
        with_range(cells, ["predictor"]), [DEFAULT_KNOT_COUNT]
    )
    scores = cross_validate(LeastSquares(["predictor", "n_rows"]), design_df)
    scores = scores.selectExpr("predictor", "n_rows AS n_cars", "cv_mse")
    return mark_best(
        scores, "cv_mse", [sort_key_from_list("predictor", SCREENED_PREDICTORS)]
    )
