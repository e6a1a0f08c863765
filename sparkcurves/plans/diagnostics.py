"""Diagnostic jobs for fitted curves: error breakdowns, residual analysis and confidence bands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.functions.numeric import weighted_mean
from sparkcurves.operators.curves import Curves
from sparkcurves.operators.designs import LINEAR, QUADRATIC, ModelSpec, cubic_spline
from sparkcurves.operators.joins import attach, explode_values
from sparkcurves.operators.least_squares import fit_models, fit_spline, make_cv_splits
from sparkcurves.operators.observations import to_cells, training_cells
from sparkcurves.operators.resampling import NUM_FOLDS, with_folds, with_split
from sparkcurves.operators.scoring import clip, mean_squared_error, response_extremes
from sparkcurves.operators.smoothing import fit_budgeted_splines
from sparkcurves.operators.tuning import make_local_fit_predict
from sparkcurves.operators.uncertainty import (
    compute_bootstrap_band,
    compute_standard_errors,
)
from sparkcurves.operators.validation import backtest, compute_errors_by_training_size
from sparkcurves.plans import DEFAULT_KNOT_COUNT
from sparkcurves.sources.tables import car_observations
from sparkcurves.workspace import run_concurrently, materialize

DEFAULT_SPLINE = cubic_spline(DEFAULT_KNOT_COUNT)

TRAINING_PERCENTS = (20, 40, 60, 80, 100)
HORSEPOWER_BIN_WIDTH = 10.0
# A row is an outlier if its absolute residual exceeds this multiple of the RMSE.
OUTLIER_THRESHOLD = 3


def _with_prediction_columns(
    points: DataFrame, curves: Curves, models: Sequence[ModelSpec]
) -> DataFrame:
    """Add a prediction column named after each model."""
    for name, _, _ in models:
        points = curves.only("model", name).predict(points, name)
    return points


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training and test MSE of the linear, quadratic and default spline models."""
    cells = materialize(
        to_cells(with_split(car_observations(spark, data_dir)), ["split"])
    )
    models = [LINEAR, QUADRATIC, DEFAULT_SPLINE]
    curves = fit_models(cells.filter("split = 'train'"), models)
    predictions = curves.predict(
        explode_values(cells, "model", [model.model for model in models])
    )
    return mean_squared_error(predictions, ["model", "split"])


def clip_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's smoothing spline on a grid, with raw and clipped predictions."""
    training = with_split(car_observations(spark, data_dir)).filter("split = 'train'")
    cells = materialize(to_cells(training))
    curve = clip(fit_budgeted_splines(cells).on_grid(), response_extremes(cells))
    return curve.withColumnRenamed("x", "x0")


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's out-of-fold predictions from the quadratic, spline and local models."""
    cars = with_folds(car_observations(spark, data_dir))
    cells = materialize(to_cells(cars, ["fold"]))
    models = [QUADRATIC, DEFAULT_SPLINE]
    folds = range(NUM_FOLDS)
    join_keys = ["fold", "x"]
    curves, local_predictions = run_concurrently(
        spark,
        lambda: fit_models(cells, models, make_cv_splits(folds)),
        lambda: make_local_fit_predict([1])(
            training_cells(cells, [], folds), cells, ["fold"]
        ),
    )
    predictions = _with_prediction_columns(
        local_predictions.select(*join_keys, "fitted"), curves, models
    )
    return attach(cars, predictions, join_keys).selectExpr(
        "id AS car_id",
        "fold",
        "y AS mpg",
        "quadratic AS quadratic_mpg",
        "regression_spline AS spline_mpg",
        "fitted AS local_mpg",
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error by training set size, to show whether more data would help."""
    cars = car_observations(spark, data_dir)
    return compute_errors_by_training_size(
        cars, [QUADRATIC, DEFAULT_SPLINE], TRAINING_PERCENTS
    )


def backtest_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model year with a quadratic fitted on all earlier years."""
    cars = car_observations(spark, data_dir, keep=["model_year"]).filter(
        "model_year IS NOT NULL"
    )
    return backtest(cars, "model_year")


def holdout_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test MSE of the quadratic and the spline by origin and model year."""
    segment_cols = ["origin", "model_year"]
    models = [QUADRATIC, DEFAULT_SPLINE]
    cars = with_split(car_observations(spark, data_dir, keep=segment_cols))
    curves = fit_models(materialize(to_cells(cars.filter("split = 'train'"))), models)
    return (
        _with_prediction_columns(cars.filter("split = 'test'"), curves, models)
        .groupBy(*segment_cols)
        .agg(
            F.count("*").alias("n_test"),
            F.avg(F.expr("y - quadratic") ** 2).alias("quadratic_mse"),
            F.avg(F.expr("y - regression_spline") ** 2).alias("spline_mse"),
        )
    )


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean observed and mean predicted mpg in 10-horsepower bins."""
    cells = materialize(to_cells(car_observations(spark, data_dir)))
    models = [LINEAR, QUADRATIC, DEFAULT_SPLINE]
    return (
        _with_prediction_columns(cells, fit_models(cells, models), models)
        .groupBy(
            (F.floor(F.col("x") / HORSEPOWER_BIN_WIDTH) * HORSEPOWER_BIN_WIDTH).alias(
                "band_start"
            )
        )
        .agg(
            F.sum("n").alias("n_cars"),
            weighted_mean("y", "n").alias("mean_mpg"),
            weighted_mean("line", "n").alias("mean_line"),
            weighted_mean("quadratic", "n").alias("mean_quadratic"),
            weighted_mean("regression_spline", "n").alias("mean_spline"),
        )
    )


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cars with outlying spline residuals, such as those recorded in the wrong unit."""
    cars = car_observations(spark, data_dir)
    spline = fit_spline(cars, DEFAULT_KNOT_COUNT)
    rmse_df = spline.table.selectExpr("nullif(sqrt(train_mse), 0) AS rms")
    return (
        attach(spline.predict(cars), rmse_df)
        .filter(F.expr("abs(y - fitted)") > F.col("rms") * OUTLIER_THRESHOLD)
        .withColumn("z", F.expr("(y - fitted) / rms"))
        .selectExpr("id AS car_id", "x AS horsepower", "y AS mpg", "fitted", "z")
    )


def spline_confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spline's classical standard errors for the fitted mean and for a new car."""
    band = compute_standard_errors(
        car_observations(spark, data_dir), DEFAULT_KNOT_COUNT
    )
    return band.withColumnsRenamed({"x": "x0", "se_new": "se_new_car"})


def bootstrap_curve_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence band for the spline that is robust to heteroscedasticity."""
    band = compute_bootstrap_band(car_observations(spark, data_dir), DEFAULT_KNOT_COUNT)
    return band.withColumnRenamed("x", "x0")
