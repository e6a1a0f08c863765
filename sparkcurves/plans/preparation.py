"""Cleaning, shuffling, splitting and feature engineering for the cars dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.functions.basis import (
    uniform_knots,
    polynomial_basis,
    truncated_powers,
)
from sparkcurves.functions.numeric import is_finite
from sparkcurves.operators.curves import grid_over
from sparkcurves.operators.designs import ranges
from sparkcurves.operators.joins import attach, explode_values
from sparkcurves.operators.observations import (
    to_singleton_cells,
    unpivot_predictors,
    is_complete,
    to_cells,
)
from sparkcurves.operators.ordering import with_position
from sparkcurves.operators.resampling import (
    with_shuffle_position,
    with_split,
    with_split_and_folds,
)
from sparkcurves.operators.study import KNOT_COUNTS
from sparkcurves.plans import DEFAULT_KNOT_COUNT
from sparkcurves.sources.publishing import publish
from sparkcurves.sources.tables import car_observations, read_table
from sparkcurves.workspace import resolve_output_folder

log = logging.getLogger(__name__)

PREDICTORS = (
    "cylinders",
    "displacement",
    "horsepower",
    "weight",
    "acceleration",
    "model_year",
)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cars that pass each completeness rule: model columns only, and all columns."""
    cars = read_table(spark, data_dir, "cars")
    passed_rules = F.when(is_complete(cars), F.lit(["model_columns", "all_columns"]))
    rule_name = F.explode(passed_rules.otherwise(F.lit(["model_columns"]))).alias(
        "rule_name"
    )
    return cars.filter(is_complete(cars, ["horsepower", "mpg"])).select(
        rule_name, "car_id"
    )


def select_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the predictor and response columns of the valid cars as model input."""
    return car_observations(spark, data_dir).withColumnRenamed("id", "car_id")


def first_per_x(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first car per horsepower value and number the rows as smoothing spline points."""
    points = with_position(to_cells(car_observations(spark, data_dir)), ["x"])
    return points.selectExpr(
        "x AS horsepower",
        "pos AS point_no",
        "first_id AS car_id",
        "first_y AS mpg",
        "n AS n_cars",
    )


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each car a zero-based position in a reproducible random order."""
    cars = with_shuffle_position(car_observations(spark, data_dir))
    return cars.selectExpr("id AS car_id", "pos")


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create an exact 90/10 train/test split and write it partitioned by ``split``."""
    folder = resolve_output_folder(spark, output_dir, "train_test_split")
    cars = with_split(car_observations(spark, data_dir))
    cars = cars.selectExpr("id AS car_id", "x AS horsepower", "y AS mpg", "split")
    published = publish(cars, f"{folder}/cars", partition_by="split")
    sizes = dict(
        publish(published.groupBy("split").count(), f"{folder}/split_sizes").collect()
    )
    log.info("%d cars train and %d test", sizes.get("train", 0), sizes.get("test", 0))
    return published


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training cars to the ten cross-validation folds shared by all tuning stages."""
    cars = with_split_and_folds(car_observations(spark, data_dir))
    return cars.filter("split = 'train'").selectExpr("id AS car_id", "fold")


def equispaced_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sets of one to ten evenly spaced knots over each maker's horsepower range."""
    cars = to_singleton_cells(car_observations(spark, data_dir, keep=["maker"]))
    return (
        explode_values(ranges(cars, ["maker"]), "k", KNOT_COUNTS)
        .select(
            "maker",
            "k",
            F.posexplode(uniform_knots("lo", "hi", "k")).alias("index", "knot"),
        )
        .selectExpr("maker", "k", "index + 1 AS knot_no", "knot")
    )


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the predictors and expand each finite value to quadratic features, keeping mpg."""
    cars = read_table(spark, data_dir, "cars").filter(is_finite("mpg"))
    features = [
        term.alias(f"p{power}") for power, term in enumerate(polynomial_basis("x", 2))
    ]
    unpivoted = unpivot_predictors(cars, PREDICTORS).filter(is_finite("x"))
    return unpivoted.select("car_id", "predictor", "mpg", *features)


def truncated_power_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default spline's design matrix, one row per car, for use in any linear model."""
    cars = to_singleton_cells(car_observations(spark, data_dir))
    x_range = ranges(cars).withColumn("k", F.lit(DEFAULT_KNOT_COUNT))
    cars = attach(cars, x_range.select(uniform_knots("lo", "hi", "k").alias("knots")))
    terms = truncated_powers(
        "x", [F.get("knots", index) for index in range(DEFAULT_KNOT_COUNT)]
    )
    features = [term.alias(f"b{index}") for index, term in enumerate(terms)]
    return cars.select(F.col("id").alias("car_id"), *features)


def evaluation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluation grid of 400 evenly spaced points over the training range."""
    train_df = with_split(car_observations(spark, data_dir)).filter("split = 'train'")
    return grid_over(train_df).withColumnRenamed("x", "x0")
