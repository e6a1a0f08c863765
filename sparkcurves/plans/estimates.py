"""Impute, clip and evaluate third-party mpg estimates for tested cars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.functions.numeric import finite_or_null, is_finite
from sparkcurves.operators.joins import lookup
from sparkcurves.operators.scoring import clip, impute
from sparkcurves.sources.tables import car_observations, read_table

ERROR_QUANTILES = {"q1": 0.25, "median_error": 0.5, "q3": 0.75, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000


def _load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    estimates = read_table(spark, data_dir, "mpg_estimates")
    return estimates.selectExpr("estimate_id", "claimed_mpg AS fitted").distinct()


def with_errors(
    estimates: DataFrame, cars: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Add the measured ``mpg`` and the estimate's ``error``, null where an input is not finite.

    The estimates are skewed toward a few cars, so the join is salted when the lookup table is too
    large to broadcast. ``traffic`` is forwarded to ``lookup``.
    """
    measured_mpg = cars.filter(is_finite("mpg")).select("car_id", "mpg")
    joined = lookup(estimates, measured_mpg, ["car_id"], traffic=traffic)
    return joined.withColumn("error", finite_or_null("claimed_mpg") - F.col("mpg"))


def _load_scored_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "mpg_estimates")
    estimates = raw_df.select(
        "estimate_id", "car_id", "estimator", "claimed_mpg"
    ).distinct()
    return with_errors(estimates, read_table(spark, data_dir, "cars"), traffic=raw_df)


def impute_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing estimates with the mean observed mpg."""
    imputed = impute(_load_claims(spark, data_dir), car_observations(spark, data_dir))
    return imputed.withColumnRenamed("fitted", "filled_mpg")


def clip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip estimates to the observed mpg range, extended by 20% on each side."""
    clipped = clip(_load_claims(spark, data_dir), car_observations(spark, data_dir))
    return clipped.selectExpr("estimate_id", "clipped AS clipped_mpg")


def masked_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each estimator's MSE over valid rows, with total, matched and scored row counts."""
    return (
        _load_scored_estimates(spark, data_dir)
        .groupBy("estimator")
        .agg(
            F.count("*").alias("n_estimates"),
            F.count("mpg").alias("n_matched"),
            F.count("error").alias("n_scored"),
            F.expr("avg(error * error) AS mse"),
        )
    )


def approx_error_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and p99 of each estimator's absolute errors, without sorting."""
    abs_error = F.abs("error")
    quantiles = F.percentile_approx(
        abs_error, list(ERROR_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _load_scored_estimates(spark, data_dir)
        .filter("error IS NOT NULL")
        .groupBy("estimator")
        .agg(
            F.count("*").alias("n_scored"),
            F.min(abs_error).alias("min_error"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(ERROR_QUANTILES)
            ],
            F.max(abs_error).alias("max_error"),
        )
    )
