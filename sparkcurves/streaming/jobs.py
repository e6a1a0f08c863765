"""Streaming jobs over the fuel-economy tables, whose directories receive new files over time.

Each job resumes from the checkpoint of the last run on the same ``output_dir``. No watermarks are
used: late rows are always included, so results do not depend on arrival order or batching.
See ``sinks`` for ``interval``. ``inbox`` sets the input directory if it differs from the table's.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.functions.columns import alias_columns
from sparkcurves.functions.kernel import GAUSSIAN, Kernel
from sparkcurves.functions.numeric import finite_or_null
from sparkcurves.operators.curves import Curves
from sparkcurves.operators.designs import with_fixed_design
from sparkcurves.operators.joins import attach, can_broadcast, explode_values
from sparkcurves.operators.least_squares import LeastSquares, fit_spline
from sparkcurves.operators.observations import to_cells, to_observations
from sparkcurves.operators.quadratic import fit_quadratics
from sparkcurves.plans import DEFAULT_KNOT_COUNT
from sparkcurves.plans.estimates import with_errors
from sparkcurves.plans.units import (
    FIVE_MINUTES,
    MINUTES,
    POOLED_BANDWIDTH,
    UNIT_BANDWIDTH,
)
from sparkcurves.sources.csv_exports import read_lines
from sparkcurves.sources.publishing import list_committed_versions
from sparkcurves.sources.tables import (
    CAR_EXPORT,
    car_observations,
    read_table,
    table_path,
)
from sparkcurves.streaming import sinks
from sparkcurves.streaming.curves import running_curves
from sparkcurves.streaming.deduplication import deduplicate_stream
from sparkcurves.workspace import materialize, resolve_output_folder

# Spline boundaries and knots, in horsepower. Fixed because a stream's range is unknown in advance.
STREAM_BREAKS = (50, 100, 150, 200, 250, 300)
REPORTED_HORSEPOWER = range(50, 301, 10)

# Read schema for each table, limited to the columns the jobs use.
_SCHEMAS = {
    "cars": "car_id bigint, horsepower double, mpg double, tested_at timestamp_ntz",
    "score_requests": "request_id bigint, horsepower double, requested_at timestamp_ntz",
    "mpg_estimates": (
        "estimate_id bigint, car_id bigint, estimator string, claimed_mpg double, "
        "estimated_at timestamp_ntz"
    ),
    "curve_samples": (
        "sample_id bigint, unit_id bigint, t double, reading double, sampled_at timestamp_ntz"
    ),
}
# Maximum number of files per micro-batch when processing a backlog.
_FILES_PER_BATCH = 10_000


def _read_input_stream(
    spark: SparkSession, data_dir: str, inbox: str | None, table: str
) -> DataFrame:
    # Use a glob pattern so the table path can be either a directory or a single file.
    path_glob = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(_SCHEMAS[table]).option(
        "maxFilesPerTrigger", _FILES_PER_BATCH
    )
    return reader.parquet(inbox or path_glob)


def _to_car_observations(cars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return to_observations(cars, "car_id", "horsepower", "mpg", keep)


def _deduplicate_samples(raw_samples: DataFrame, key: str) -> DataFrame:
    return deduplicate_stream(
        to_observations(raw_samples, "sample_id", "t", "reading", [key]), "id"
    )


def stream_csv_ingest(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    interval: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Append complete records from incoming CSV exports to a table, exactly once."""
    output_path = resolve_output_folder(spark, output_dir, "stream_csv_ingest")
    reader = spark.readStream.option("maxFilesPerTrigger", _FILES_PER_BATCH)
    records = CAR_EXPORT.records(
        read_lines(reader, inbox, line_end), ["file_name"], complete=True
    )
    return sinks.append(records, f"{output_path}/ingested_cars", interval)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Deduplicate incoming requests and score them with a spline fitted and saved on first run."""
    output_path = resolve_output_folder(spark, output_dir, "stream_score_requests")
    if not list_committed_versions(spark, f"{output_path}/model"):
        fit_spline(car_observations(spark, data_dir), DEFAULT_KNOT_COUNT).save(
            f"{output_path}/model"
        )
    requests = _read_input_stream(spark, data_dir, inbox, "score_requests").selectExpr(
        "request_id", "date(requested_at) AS request_day", "horsepower AS x"
    )
    spline = Curves.load(spark, f"{output_path}/model")
    predictions = spline.predict(
        deduplicate_stream(requests, "request_id"), "predicted_mpg"
    )
    return sinks.append(predictions.drop("x"), f"{output_path}/predictions", interval)


def stream_spline_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally refit a regression spline, storing sufficient statistics for each segment."""
    output_path = resolve_output_folder(spark, output_dir, "stream_spline_refit")
    fitter = LeastSquares(max_knots=len(STREAM_BREAKS) - 2)

    def refit(cars: DataFrame, previous_model: DataFrame | None) -> DataFrame:
        batch_stats = fitter.sums(with_fixed_design(to_cells(cars), STREAM_BREAKS))
        return fitter.update(previous_model, batch_stats).table

    cars = _to_car_observations(_read_input_stream(spark, data_dir, inbox, "cars"))
    model = sinks.upsert(
        cars, f"{output_path}/spline", ["degree"], refit, "append", interval
    )
    grid = explode_values(spark.range(1), "x0", REPORTED_HORSEPOWER).withColumn(
        "x", F.col("x0")
    )
    predictions = attach(
        Curves(model).predict(grid), model.select("n_train", "train_mse")
    )
    return predictions.selectExpr(
        "x0", "fitted", "nvl(n_train, 0) AS n_cars", "train_mse"
    )


def stream_weekly_quadratic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Fit one quadratic per test week to track drift, updating it when late data arrives."""
    output_path = resolve_output_folder(spark, output_dir, "stream_weekly_quadratic")
    dated_cars = _read_input_stream(spark, data_dir, inbox, "cars").filter(
        "tested_at IS NOT NULL"
    )
    cars = _to_car_observations(dated_cars, keep=["tested_at"])
    cars_with_week = cars.withColumn(
        "week_start", F.trunc(F.to_date("tested_at"), "week")
    )
    fits = fit_quadratics(cars_with_week, ["week_start"])
    models = fits.selectExpr("week_start", "n AS n_cars", "c0", "c1", "c2")
    return sinks.upsert(
        models, f"{output_path}/weekly_models", ["week_start"], interval=interval
    )


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track each estimator's daily MSE and missing-value count as estimates arrive."""
    output_path = resolve_output_folder(spark, output_dir, "stream_error_monitor")
    keys = ["estimate_day", "estimator"]
    cars = read_table(spark, data_dir, "cars")
    aggregates = {
        "n_estimates": F.count("*"),
        "n_missing": F.count_if(finite_or_null("claimed_mpg").isNull()),
        "n_scored": F.count("error"),
        "squared_error": F.expr("sum(error * error)"),
    }

    def summarize_batch(batch_df: DataFrame) -> DataFrame:
        # Filter on the ID range to enable file skipping. For small batches, also apply a broadcast
        # semi join to avoid shuffling the whole cars table.
        car_ids = batch_df.select("car_id")
        in_range = F.col("car_id").between(
            *car_ids.agg(F.min("car_id"), F.max("car_id")).first()
        )
        actuals = cars.filter(in_range).select("car_id", "mpg")
        if can_broadcast(car_ids):
            actuals = materialize(actuals.join(F.broadcast(car_ids), "car_id", "semi"))
        return (
            with_errors(batch_df, actuals)
            .groupBy(*keys)
            .agg(*alias_columns(aggregates))
        )

    estimates = _read_input_stream(spark, data_dir, inbox, "mpg_estimates")
    dated_estimates = estimates.withColumn(
        "estimate_day", F.to_date("estimated_at")
    ).drop("estimated_at")
    scores = sinks.aggregate_incrementally(
        deduplicate_stream(dated_estimates, "estimate_id"),
        f"{output_path}/daily_scores",
        keys,
        summarize=summarize_batch,
        merge={name: F.sum(name) for name in aggregates},
        results={"mse": F.try_divide("squared_error", "n_scored")},
        interval=interval,
    )
    return scores.drop("squared_error")


def stream_unit_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    inbox: str | None = None,
    kernel: Kernel = GAUSSIAN,
) -> DataFrame:
    """Maintain each unit's curve on a five-minute grid, upserting only rows affected by new data.

    ``kernel`` must not change between runs on the same ``output_dir``.
    """
    output_path = (
        f"{resolve_output_folder(spark, output_dir, 'stream_unit_curves')}/unit_curves"
    )
    samples = _deduplicate_samples(
        _read_input_stream(spark, data_dir, inbox, "curve_samples"), "unit_id"
    )
    curves = running_curves(samples, ["unit_id"], FIVE_MINUTES, UNIT_BANDWIDTH, kernel)
    return sinks.upsert(curves, output_path, ["unit_id", "t0"], interval=interval)


def stream_pooled_mean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    inbox: str | None = None,
    kernel: Kernel = GAUSSIAN,
) -> DataFrame:
    """Maintain each day's pooled mean function, updating past days when late samples arrive.

    ``kernel`` must not change between runs on the same ``output_dir``.
    """
    output_path = (
        f"{resolve_output_folder(spark, output_dir, 'stream_pooled_mean')}/daily_means"
    )
    raw_samples = _read_input_stream(spark, data_dir, inbox, "curve_samples")
    dated_samples = raw_samples.withColumn("sample_day", F.to_date("sampled_at"))
    samples = _deduplicate_samples(dated_samples, "sample_day")
    means = running_curves(samples, ["sample_day"], MINUTES, POOLED_BANDWIDTH, kernel)
    means = means.withColumnRenamed("smooth", "mean_curve")
    return sinks.upsert(means, output_path, ["sample_day", "t0"], interval=interval)
