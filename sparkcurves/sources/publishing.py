"""Write versioned result tables that round-trip exactly.

A published table is a directory of numbered versions (``v000001`` and so on). Readers use the
latest committed version, so republishing replaces the table atomically and a failed run leaves the
previous version current. Nothing is ever deleted: retention of old versions is up to the owner of
the directory.

``catalog.publish_table`` also registers the table in the catalog, so any SQL reader can query the
current version by name. Tools without a catalog can resolve it from the ``_CURRENT`` pointer file:
``pyarrow.parquet.read_table(table / (table / "_CURRENT").read_text())``.
"""

import json
import uuid
from contextlib import closing
from typing import Literal

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkcurves.errors import SourceError

FileFormat = Literal["parquet", "csv"]

POINTER_FILE = "_CURRENT"
# Strings may contain newlines, so CSV files are not splittable and must stay small.
MAX_CSV_FILE_ROWS = 1_000_000

_VERSION_GLOB = "v" + "[0-9]" * 6

# Standard CSV with a header: embedded quotes are doubled and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so other libraries resolve it as Spark does."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path, as resolved by Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    fs, glob_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or []
    )


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def _set_current_version(spark: SparkSession, version_path: str) -> None:
    table_dir, _, version_name = version_path.rpartition("/")
    _write_text(spark, f"{table_dir}/{POINTER_FILE}", version_name)


def _schema_file_path(version_path: str, file_format: FileFormat) -> str:
    table_dir, _, version_name = version_path.rpartition("/")
    return f"{table_dir}/_{version_name}{'.csv' if file_format == 'csv' else ''}.schema.json"


def _read_stored_schema(
    spark: SparkSession, version_path: str, file_format: FileFormat
) -> StructType | None:
    """Read a version's sidecar schema, or return ``None`` if it has none for this format."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, _schema_file_path(version_path, file_format)
    )
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return StructType.fromJson(json.loads(stream.readAllBytes()))


def list_committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of a table's versions that have a ``_SUCCESS`` marker, oldest first."""
    markers = expand_glob(spark, f"{path}/{_VERSION_GLOB}/_SUCCESS")
    return [marker.removesuffix("/_SUCCESS") for marker in markers]


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version of the table at ``path``."""
    versions = list_committed_versions(spark, path)
    if not versions:
        raise SourceError(f"nothing has been published at {path}")
    return versions[-1]


def _next_version_path(spark: SparkSession, path: str) -> str:
    all_versions = expand_glob(spark, f"{path}/{_VERSION_GLOB}")
    last_version = int(all_versions[-1].rpartition("/v")[2]) if all_versions else 0
    return f"{path}/v{last_version + 1:06d}"


def _create_writer(table: DataFrame) -> DataFrameWriter:
    return table.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def publish(table: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet version that supersedes any previous one, and read it back."""
    version_path = _next_version_path(table.sparkSession, path)
    _write_text(
        table.sparkSession,
        _schema_file_path(version_path, "parquet"),
        table.schema.json(),
    )
    _create_writer(table).parquet(version_path, partitionBy=partition_by)
    _set_current_version(table.sparkSession, version_path)
    return table.sparkSession.read.schema(table.schema).parquet(version_path)


def read_version(spark: SparkSession, version_path: str) -> DataFrame:
    """Read a version using its sidecar schema, since inference can fail on an empty version."""
    schema = _read_stored_schema(spark, version_path, "parquet")
    return (spark.read.schema(schema) if schema else spark.read).parquet(version_path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version written by ``publish``."""
    return read_version(spark, current_version_path(spark, path))


def publish_csv(table: DataFrame, path: str) -> DataFrame:
    """Like ``publish``, but as CSV. Nulls are written as empty fields and empty strings as ``""``."""
    version_path = _next_version_path(table.sparkSession, path)
    _write_text(
        table.sparkSession, _schema_file_path(version_path, "csv"), table.schema.json()
    )
    _create_writer(table).option("maxRecordsPerFile", MAX_CSV_FILE_ROWS).csv(
        version_path, **_CSV_DIALECT
    )
    _set_current_version(table.sparkSession, version_path)
    return read_published_csv(table.sparkSession, path, table.schema)


def csv_read_options() -> dict[str, str | bool]:
    """Return the reader options that round-trip the output of ``publish_csv`` exactly."""
    # By default Spark also reads quoted empty strings as null. With a sentinel that matches no
    # real value, only unquoted empty fields become null.
    return {"multiLine": True, "nullValue": uuid.uuid4().hex, **_CSV_DIALECT}


def read_published_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest version written by ``publish_csv``."""
    return spark.read.csv(
        current_version_path(spark, path), schema, **csv_read_options()
    )


def is_published(table: DataFrame, path: str, file_format: FileFormat) -> bool:
    """Return whether the current version has the same format, schema and rows, in any row order."""
    spark = table.sparkSession
    versions = list_committed_versions(spark, path)
    schema = _read_stored_schema(spark, versions[-1], file_format) if versions else None
    if schema is None or schema.simpleString() != table.schema.simpleString():
        return False
    is_csv = file_format == "csv"
    current_df = (
        read_published_csv(spark, path, schema)
        if is_csv
        else read_published(spark, path)
    )
    return _checksum(current_df) == _checksum(table)


def _checksum(table: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    # JSON distinguishes null from any string; the cast keeps the microseconds that JSON drops.
    row_hash = F.xxhash64(F.to_json(F.struct("*")), F.struct("*").cast("string"))
    return table.agg(F.count("*"), F.sum(row_hash.cast("decimal(38)"))).first()
