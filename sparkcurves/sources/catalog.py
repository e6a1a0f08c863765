"""Read and publish catalog tables by name.

A published table is an external table whose location is its current version (see ``publishing``).
A new version is fully written before the location is updated, so readers in any engine that shares
the catalog see either all the old rows or all the new rows, without duplicates.
"""

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sparkcurves.errors import CatalogError
from sparkcurves.sources import publishing
from sparkcurves.sources.outages import Outage, UnreadableSourceError
from sparkcurves.sources.publishing import FileFormat

# Override session settings that skip bad files, which would silently return partial data.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}

_TABLE_NAME_PATTERN = re.compile(r"(\w+|`[^`]+`)(\.(\w+|`[^`]+`))*", re.ASCII)
_PUBLISHERS = {"parquet": publishing.publish, "csv": publishing.publish_csv}
# Table property that marks a table as published by this library and stores its file format.
_FORMAT_PROPERTY = "sparkcurves.format"


def is_table_name(spark: SparkSession, source: str) -> bool:
    """Return whether ``source`` is a table name rather than a path.

    An ambiguous value such as ``cars.parquet`` is treated as a path only if it exists on the file
    system and not in the catalog.
    """
    if not _TABLE_NAME_PATTERN.fullmatch(source):
        return False
    return _table_exists(spark, source) or not publishing.exists(spark, source)


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a table or view of any format by name, or a Parquet table by path."""
    reader = spark.read.options(**STRICT_READ_OPTIONS)
    if not is_table_name(spark, source):
        return reader.parquet(source)
    if (location := _get_table_details(spark, source).get("Location")) is None:
        return reader.table(source)
    # Spark caches file listings, and reads a table whose directory is missing as empty.
    spark.catalog.refreshTable(source)
    df = reader.table(source)
    if df.isEmpty() and not publishing.exists(spark, location):
        message = f"the folder of {source} does not exist: {location}"
        raise UnreadableSourceError(Outage("missing", "PATH_NOT_FOUND", message))
    return df


def publish_table(
    df: DataFrame, name: str, path: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Overwrite the table ``name``, storing its versions under ``path``, and read it back.

    A failed run leaves the table unchanged, and no files are ever deleted. The write is skipped if
    the current version has the same rows in any order; on a rerun, this check scans both datasets.

    Raises:
        CatalogError: The name belongs to a table or view that was not published by this function.
    """
    if file_format not in _PUBLISHERS:
        raise ValueError(
            f"the format must be one of {', '.join(_PUBLISHERS)}, not {file_format!r}"
        )
    spark = df.sparkSession
    existing_format = _get_published_format(spark, name)
    is_compatible = (
        existing_format == file_format and spark.table(name).dtypes == df.dtypes
    )
    if not publishing.is_published(df, path, file_format):
        _PUBLISHERS[file_format](df, path)

    sql_args = {"name": name, "edition": publishing.current_version_path(spark, path)}
    if is_compatible:
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :edition", sql_args)
        return spark.table(name)
    # A schema change requires recreating the table. Dropping an external table keeps its files.
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_args)
    options = publishing.csv_read_options() if file_format == "csv" else {}
    options = {
        key: str(value) for key, value in (options | STRICT_READ_OPTIONS).items()
    }
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({df.schema.toNullable().toDDL()}) USING {file_format} "
        f"OPTIONS ({', '.join(f'{key} = :{key}' for key in options)}) LOCATION :edition "
        f"TBLPROPERTIES ('{_FORMAT_PROPERTY}' = '{file_format}')",
        sql_args | options,
    )
    return spark.table(name)


@dataclass(frozen=True)
class Destination:
    """A job's output ``folder`` and an optional ``database`` to register its tables in."""

    folder: str
    database: str | None = None

    def publish(
        self, df: DataFrame, name: str, file_format: FileFormat = "parquet"
    ) -> DataFrame:
        """Overwrite the table ``name`` and read it back."""
        path = f"{self.folder}/{name}"
        if self.database is None:
            return _PUBLISHERS[file_format](df, path)
        df.sparkSession.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [self.database]
        )
        return publish_table(df, f"{self.database}.{name}", path, file_format)


def _table_exists(spark: SparkSession, name: str) -> bool:
    try:
        return spark.catalog.tableExists(name)
    except AnalysisException:
        # The identifier has more parts than its catalog supports.
        return False


def _get_table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the detailed metadata from ``DESCRIBE TABLE EXTENDED``, such as 'Location'."""
    details = {}
    for label, value, _ in spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [name]
    ).collect():
        if details or label.startswith("# Detailed"):
            details[label] = value
    return details


def _get_published_format(spark: SparkSession, name: str) -> str | None:
    """Return the file format of a published table, or ``None`` if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    properties = dict(spark.sql("SHOW TBLPROPERTIES IDENTIFIER(?)", [name]).collect())
    if (
        _FORMAT_PROPERTY not in properties
        or _get_table_details(spark, name).get("Type") != "EXTERNAL"
    ):
        raise CatalogError(f"{name} exists and was not published by this library")
    return properties[_FORMAT_PROPERTY]
