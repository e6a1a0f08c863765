"""Local regression of mpg with a Gaussian kernel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.functions.kernel import population_stddev, silverman
from sparkcurves.functions.numeric import is_finite
from sparkcurves.operators.functional import compute_grid_weights
from sparkcurves.operators.local import with_local_fits
from sparkcurves.operators.observations import to_cells
from sparkcurves.sources.tables import car_observations, read_table, request_points
from sparkcurves.workspace import materialize


def _load_cells(
    spark: SparkSession, data_dir: str, predictor: str = "horsepower"
) -> DataFrame:
    return materialize(
        to_cells(car_observations(spark, data_dir, predictor)).select("x", "n", "y")
    )


def silverman_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Silverman's rule-of-thumb bandwidth for each maker's horsepower values."""
    return (
        car_observations(spark, data_dir, keep=["maker"])
        .groupBy("maker")
        .agg(
            F.count("*").alias("n_cars"),
            population_stddev("x").alias("sd_x"),
            silverman("x").alias("bandwidth"),
        )
    )


def gaussian_kernel_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel weights of the horsepower values that contribute to each grid point."""
    weights = compute_grid_weights(_load_cells(spark, data_dir))
    return weights.selectExpr(
        "grid_no", "x AS horsepower", "x0", "n AS n_cars", "kernel_weight"
    )


def local_polynomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return local linear and quadratic predictions and the support count for each request."""
    requests = request_points(spark, data_dir)
    fits = with_local_fits(
        requests, _load_cells(spark, data_dir), degree=2, count_support=True
    )
    return fits.selectExpr(
        "request_id", "n_support", "fit1 AS linear_mpg", "fit2 AS quadratic_mpg"
    )


def approx_local_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mpg from each finite car weight using approximate local linear regression."""
    cars = read_table(spark, data_dir, "cars").selectExpr("car_id", "weight AS x")
    cells = _load_cells(spark, data_dir, "weight")
    fits = with_local_fits(
        cars.filter(is_finite("x")), cells, degree=1, method="approximate"
    )
    return fits.selectExpr("car_id", "x AS weight", "fit1 AS predicted_mpg")
