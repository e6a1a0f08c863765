"""Per-maker models. Makers are matched exactly, and null makers form their own group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.operators.curves import grid_over
from sparkcurves.operators.joins import attach, lookup
from sparkcurves.operators.local import with_local_fits
from sparkcurves.operators.observations import to_cells
from sparkcurves.operators.quadratic import fit_quadratics, evaluate_quadratic
from sparkcurves.operators.resampling import with_group_folds
from sparkcurves.operators.smoothing import fit_budgeted_splines
from sparkcurves.operators.study import KNOT_COUNTS
from sparkcurves.operators.tuning import select_knots_by_group
from sparkcurves.sources.tables import car_observations, read_table, request_points
from sparkcurves.workspace import materialize

MAKER_KEYS = ("maker",)
# Minimum sample size for reliable predictions from a maker's own model.
MIN_CARS_PER_MAKER = 30


def _load_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return car_observations(spark, data_dir, keep=MAKER_KEYS)


def quadratic_by_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one quadratic per maker in a single pass."""
    fits = fit_quadratics(_load_cars(spark, data_dir), MAKER_KEYS)
    return fits.selectExpr(
        "maker", "n AS n_cars", "lo AS x_min", "hi AS x_max", "c0", "c1", "c2"
    )


def cv_select_knots_by_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the spline knot count for each maker, using its own folds and range."""
    cars = with_group_folds(_load_cars(spark, data_dir), MAKER_KEYS)
    cells = materialize(to_cells(cars, [*MAKER_KEYS, "fold"]))
    return select_knots_by_group(cells, MAKER_KEYS, KNOT_COUNTS)


def local_curves_by_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a local linear fit on a grid for each maker, using its own bandwidth and range."""
    cells = materialize(to_cells(_load_cars(spark, data_dir), MAKER_KEYS))
    curves = with_local_fits(grid_over(cells, MAKER_KEYS), cells, MAKER_KEYS, degree=1)
    return curves.selectExpr("maker", "grid_no", "x AS x0", "fit1 AS fitted")


def smoothing_spline_by_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothing spline per maker under a residual budget; ``regime`` gives the fit type."""
    cells = materialize(to_cells(_load_cars(spark, data_dir), MAKER_KEYS))
    splines = fit_budgeted_splines(cells, MAKER_KEYS)
    regime = F.when(F.col("penalty").isNull(), "cubic").otherwise("spline")
    regimes = splines.table.filter("segment = 0").select(
        "maker", regime.alias("regime")
    )
    return (
        lookup(splines.predict(cells), regimes, MAKER_KEYS, traffic=cells)
        .fillna({"regime": "too_few"})
        .selectExpr("maker", "x AS horsepower", "first_y AS mpg", "fitted", "regime")
    )


def predict_by_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with its maker's quadratic, falling back to the overall model."""
    cars = _load_cars(spark, data_dir)
    fit = F.struct("mean_x", "terms")
    maker_models = (
        fit_quadratics(cars.filter("maker IS NOT NULL"), MAKER_KEYS)
        .filter((F.col("n") >= MIN_CARS_PER_MAKER) & F.col("c2").isNotNull())
        .select("maker", "mean_x", "terms")
    )
    requests = lookup(
        request_points(spark, data_dir, keep=MAKER_KEYS),
        materialize(maker_models),
        MAKER_KEYS,
        traffic=read_table(spark, data_dir, "score_requests"),
    )
    has_maker_model = F.col("terms").isNotNull()
    return (
        attach(requests, fit_quadratics(cars).select(fit.alias("overall")))
        .withColumn("fit", F.when(has_maker_model, fit).otherwise(F.col("overall")))
        .select(
            "request_id",
            F.when(has_maker_model, "maker").otherwise("overall").alias("model_used"),
            evaluate_quadratic("fit", "x").alias("predicted_mpg"),
        )
    )
