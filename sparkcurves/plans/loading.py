"""Ingest source data and publish results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.functions.numeric import finite_or_null, is_finite
from sparkcurves.sources.catalog import Destination
from sparkcurves.sources.csv_exports import read_lines
from sparkcurves.sources.publishing import publish
from sparkcurves.sources.tables import CAR_EXPORT, load_cars, read_table, table_path
from sparkcurves.workspace import resolve_output_folder, unique_folder_path


def load_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failover by loading the cars with and without the primary source available."""
    fallback = table_path(data_dir, "car_csv_lines")
    columns = ["horsepower", "mpg", "model_name"]

    def load_scenario(scenario: str, primary: str) -> DataFrame:
        cars, source, _ = load_cars(spark, primary, fallback, columns)
        valid_df = (
            cars.filter(is_finite("horsepower", "mpg")) if source == "primary" else cars
        )
        labels = F.lit(scenario).alias("attempt"), F.lit(source).alias("loaded_from")
        return valid_df.select(*labels, *columns)

    primary_df = load_scenario("primary_up", table_path(data_dir, "cars"))
    return primary_df.unionByName(
        load_scenario("primary_down", unique_folder_path(spark, "absent"))
    )


def read_car_exports(
    spark: SparkSession, input_dir: str, line_sep: str | None = None
) -> DataFrame:
    """Read a folder of CSV exports into a typed DataFrame, treating '?' as null."""
    return CAR_EXPORT.records(read_lines(spark.read, input_dir, line_sep))


def csv_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each export's lines by class, and quarantine malformed and incomplete lines."""
    folder = resolve_output_folder(spark, output_dir, "csv_file_audit")
    lines = read_table(spark, data_dir, "car_csv_lines").select(
        "line_id", "file_name", "raw_line"
    )
    rejected = CAR_EXPORT.classify(lines).filter(
        "line_class IN ('malformed', 'incomplete')"
    )
    quarantine = publish(rejected, f"{folder}/quarantine")

    # Count rejected lines from the quarantine table to avoid parsing the input a second time.
    all_lines = lines.select(
        "file_name", "line_id", CAR_EXPORT.class_of_non_data().alias("kind")
    )
    rejected_classes = quarantine.selectExpr("file_name", "line_class AS kind")
    line_classes = ("blank", "header", "malformed", "incomplete")
    return (
        all_lines.unionByName(rejected_classes, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("line_id").alias("n_lines"),
            *[
                F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
                for kind in line_classes
            ],
            (F.count("line_id") - F.count("kind")).alias("n_complete"),
        )
    )


def write_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the trial scores as Parquet and CSV, and return the rows read back from both.

    The tables are registered as ``scores_parquet`` and ``scores_csv`` in ``database``, which
    defaults to the current database. Each run overwrites both tables.
    """
    folder = resolve_output_folder(spark, output_dir, "write_results")
    destination = Destination(folder, database or spark.catalog.currentDatabase())
    raw_scores = read_table(spark, data_dir, "trial_scores")
    scores = raw_scores.select(
        "study_id", "rep", "model", finite_or_null("mse").alias("mse")
    )
    parquet_df = destination.publish(scores, "scores_parquet")
    csv_df = destination.publish(scores, "scores_csv", "csv")
    return parquet_df.select(F.lit("parquet").alias("file_format"), "*").unionByName(
        csv_df.select(F.lit("csv").alias("file_format"), "*")
    )
