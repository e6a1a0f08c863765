"""Readers for the fuel-economy tables, stored as ``<name>.parquet`` files or directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkcurves.operators.observations import is_complete, to_observations
from sparkcurves.sources.catalog import STRICT_READ_OPTIONS, is_table_name, read_source
from sparkcurves.sources.csv_exports import CsvFormat, read_complete_rows, read_lines
from sparkcurves.sources.fallback import (
    Loaded,
    Source,
    load_with_fallback,
    validate_readable,
)

# Schema of the cars CSV export.
CAR_EXPORT = CsvFormat(
    {
        "mpg": "double",
        "cylinders": "int",
        "displacement": "double",
        "horsepower": "double",
        "weight": "double",
        "acceleration": "double",
        "model_year": "int",
        "origin": "int",
        "model_name": "string",
    }
)

_MAX_DUPLICATES_PER_GROUP = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def car_observations(
    spark: SparkSession,
    data_dir: str,
    predictor: str = "horsepower",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read the cars with a finite predictor and mpg as observations."""
    return to_observations(
        read_table(spark, data_dir, "cars"), "car_id", predictor, "mpg", keep
    )


def sample_deliveries(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the curve samples with a finite time and reading as observations, keeping duplicates."""
    samples = read_table(spark, data_dir, "curve_samples")
    return to_observations(samples, "sample_id", "t", "reading", keep)


def request_points(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read one point per prediction request, deduplicating repeated deliveries."""
    requests = read_table(spark, data_dir, "score_requests")
    return requests.selectExpr("request_id", "horsepower AS x", *keep).distinct()


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a directory of CSV files and assign each a deterministic ``line_id``.

    The ID is a hash of the line's text and its occurrence number among identical lines, so it does
    not depend on how lines are distributed across files.
    """
    # Number duplicates in chunks to avoid skew: a very frequent line is spread across many tasks.
    chunk_end = f"least(first + {_MAX_DUPLICATES_PER_GROUP - 1}, count)"
    return (
        read_lines(spark.read.options(**STRICT_READ_OPTIONS), path)
        .groupBy("raw_line")
        .count()
        .selectExpr(
            "*", f"explode(sequence(1L, count, {_MAX_DUPLICATES_PER_GROUP}L)) AS first"
        )
        .repartition("raw_line", "first")
        .selectExpr("*", f"explode(sequence(first, {chunk_end})) AS n")
        .selectExpr("xxhash64(raw_line, n) AS line_id", "raw_line")
    )


def read_exports(
    spark: SparkSession, source: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the records with no missing fields from a fallback source.

    The source is a table name, a path ending in ``.parquet``, or CSV files with the given
    ``schema``, which defaults to the cars export schema. A table contains either parsed records or
    the ``line_id`` and ``raw_line`` of exported cars. For raw lines, ``line_id`` becomes ``car_id``.
    """
    if is_table_name(spark, source) or source.rstrip("/").endswith(".parquet"):
        df = read_source(spark, source)
    elif schema:
        return read_complete_rows(spark, source, schema)
    else:
        df = read_export_lines(spark, source)
    if not {"line_id", "raw_line"} <= set(df.columns):
        return df.filter(is_complete(df))
    records = CAR_EXPORT.records(df, ["line_id"], complete=True)
    return records.withColumnRenamed("line_id", "car_id")


def load_cars(
    spark: SparkSession,
    primary: str,
    fallback: str | None = None,
    columns: Sequence[str] = ("*",),
) -> Loaded[DataFrame]:
    """Load ``columns`` from the primary table, falling back to the exports if any is unreadable."""

    def select_columns(df: DataFrame, source: Source) -> DataFrame:
        return (
            validate_readable(df.select(*columns))
            if source == "primary"
            else df.select(*columns)
        )

    return load_with_fallback(spark, primary, fallback, read_exports, select_columns)
