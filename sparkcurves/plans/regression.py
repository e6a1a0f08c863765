"""Fit polynomial and regression spline models of mpg and generate predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.functions.basis import to_standard_basis
from sparkcurves.functions.numeric import finite_or_null, is_finite
from sparkcurves.operators.additive import AdditiveModel
from sparkcurves.operators.joins import attach
from sparkcurves.operators.knot_search import learn_knots
from sparkcurves.operators.least_squares import fit_spline
from sparkcurves.operators.observations import to_cells
from sparkcurves.operators.quadratic import fit_quadratics
from sparkcurves.operators.resampling import with_split
from sparkcurves.operators.robust import refit_with_huber_loss
from sparkcurves.plans import DEFAULT_KNOT_COUNT
from sparkcurves.sources.tables import car_observations, read_table, request_points
from sparkcurves.workspace import materialize, resolve_output_folder

ADDITIVE_PREDICTORS = ("horsepower", "weight", "model_year")


def polynomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear baseline and the quadratic, and return coefficients and training MSE."""
    cars = car_observations(spark, data_dir)
    first_row = cars.first()
    fits = fit_quadratics(
        cars, degrees=(1, 2), origin=first_row.x if first_row else 0.0
    )
    return fits.selectExpr(
        "degree",
        "n AS n_cars",
        "c0",
        "c1",
        "IF(degree = 2, c2, NULL) AS c2",
        "train_mse",
    )


def regression_spline_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the default spline, and return its truncated power basis coefficients."""
    folder = resolve_output_folder(spark, output_dir, "regression_spline_fit")
    model = fit_spline(car_observations(spark, data_dir), DEFAULT_KNOT_COUNT).save(
        f"{folder}/model"
    )
    # The first piece gives the polynomial terms; each knot adds the jump in the cubic coefficient.
    jumps = F.expr(
        "transform(knots, (knot, i) -> coefficients[i + 1][3] - coefficients[i][3])"
    )
    polynomial = to_standard_basis("coefficients[0]", "lo", degree=3)
    knots = F.concat(F.array_repeat(F.lit(None), len(polynomial)), "knots")
    return (
        model.table.withColumn("multipliers", F.concat(F.array(*polynomial), jumps))
        .select("*", F.posexplode(knots).alias("term_no", "knot"))
        .withColumn("coefficient", F.get("multipliers", "term_no"))
        .selectExpr("term_no", "knot", "coefficient", "n_train AS n_cars", "train_mse")
    )


def regression_spline_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the default spline, then score each request and flag extrapolations."""
    folder = resolve_output_folder(spark, output_dir, "regression_spline_predict")
    model = fit_spline(car_observations(spark, data_dir), DEFAULT_KNOT_COUNT).save(
        f"{folder}/model"
    )
    predictions = model.predict(request_points(spark, data_dir), "predicted_mpg")
    in_range = finite_or_null("x").between(F.col("lo"), F.col("hi"))
    with_bounds = attach(predictions, model.table.select("lo", "hi"))
    return with_bounds.select(
        "request_id", "predicted_mpg", (~in_range).alias("extrapolated")
    )


def robust_spline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default spline and its outlier-robust Huber loss refit on a grid."""
    cars = car_observations(spark, data_dir)
    ols_model = fit_spline(cars, DEFAULT_KNOT_COUNT)
    curves = refit_with_huber_loss(cars, ols_model).predict(
        ols_model.on_grid(), "robust_fitted"
    )
    return curves.selectExpr(
        "grid_no", "x AS x0", "fitted AS plain_fitted", "robust_fitted"
    )


def free_knot_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimise the positions of the default spline's four knots instead of spacing them evenly."""
    cells = materialize(to_cells(car_observations(spark, data_dir)))
    return (
        learn_knots(cells, DEFAULT_KNOT_COUNT)
        .select("*", F.posexplode("knots").alias("index", "knot"))
        .selectExpr(
            "index + 1 AS knot_no", "knot", "n AS n_cars", "train_mse", "even_mse"
        )
    )


def additive_spline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an additive model on horsepower, weight and model year, and predict on the test set."""
    cars = read_table(spark, data_dir, "cars").filter(
        is_finite("mpg", *ADDITIVE_PREDICTORS)
    )
    cars = with_split(cars.selectExpr("car_id AS id", "mpg", *ADDITIVE_PREDICTORS))
    model = AdditiveModel.fit(
        cars.filter("split = 'train'"), ADDITIVE_PREDICTORS, "mpg", DEFAULT_KNOT_COUNT
    )
    return model.predict(cars.filter("split = 'test'")).selectExpr(
        "id AS car_id",
        "mpg",
        "intercept",
        "horsepower_effect",
        "weight_effect",
        "model_year_effect AS year_effect",
        "fitted AS predicted_mpg",
    )
