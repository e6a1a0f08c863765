"""Which failures change the source. All damage to files is made up for the tests."""

import os
from pathlib import Path

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from sparkcurves.errors import SourceError
from sparkcurves.sources.catalog import is_table_name
from sparkcurves.sources.fallback import load_with_fallback
from sparkcurves.sources.outages import classify_failure
from tests.support.sessions import setting


def write_parquet_folder(folder: Path, *parts: range | bytes) -> str:
    folder.mkdir()
    for i, part in enumerate(parts):
        if isinstance(part, range):
            part = pd.DataFrame({"id": part}).to_parquet()
        (folder / f"part-{i}.parquet").write_bytes(part)
    return str(folder)


def total(rows, source) -> int:
    return rows.groupBy().sum("id").first()[0]


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> dict[str, str]:
    """Source paths keyed by scenario. Each is also registered as the table ``depot.<name>``."""
    root = tmp_path_factory.mktemp("sources")
    valid_bytes = pd.DataFrame({"id": range(900)}).to_parquet()
    paths = {
        "sound": write_parquet_folder(root / "sound", range(4)),
        "spare": write_parquet_folder(root / "spare", range(100, 102)),
        "no_rows": write_parquet_folder(root / "no_rows", range(0)),
        "no_files": write_parquet_folder(root / "no_files"),
        "bad_footer": write_parquet_folder(root / "bad_footer", b"not Parquet"),
        "bad_part": write_parquet_folder(root / "bad_part", range(4), b"not Parquet"),
        "bad_page": write_parquet_folder(
            root / "bad_page", valid_bytes[:4] + b"\xff" * 996 + valid_bytes[1000:]
        ),
        "gone": str(root / "gone"),
    }
    spark.sql("CREATE DATABASE depot")
    for name, path in paths.items():
        spark.sql(
            f"CREATE TABLE depot.{name} (id bigint) USING parquet LOCATION '{path}'"
        )
    spark.sql("CREATE VIEW depot.odd_ids AS SELECT * FROM depot.sound WHERE id % 2 = 1")
    spark.range(5).createTempView("in_memory")
    return paths


@pytest.mark.parametrize(
    ("primary", "expected"),
    [
        ("sound", 6),
        ("depot.sound", 6),
        ("spark_catalog.`depot`.SOUND", 6),
        ("depot.odd_ids", 4),
        ("in_memory", 10),
        ("no_rows", None),
        ("depot.no_files", None),
    ],
)
def test_readable_primary_is_used_even_if_empty(spark, sources, primary, expected):
    loaded = load_with_fallback(
        spark, sources.get(primary, primary), "no_such_table", consume=total
    )
    assert loaded == (expected, "primary", None)


@pytest.mark.parametrize(
    ("primary", "kind"),
    [
        ("no_such_table", "unknown"),
        ("no_such_database.cars", "unknown"),
        ("no_such_catalog.depot.cars", "unknown"),
        ("gone", "missing"),
        ("depot.gone", "missing"),
        ("no_files", "missing"),
        ("bad_footer", "corrupt"),
        ("depot.bad_footer", "corrupt"),
        ("bad_part", "corrupt"),
        ("depot.bad_part", "corrupt"),
        ("bad_page", "corrupt"),
        ("no-such-scheme://host/cars", "unreachable"),
    ],
)
def test_unreadable_primary_falls_back_and_logs_reason(
    spark, sources, caplog, primary, kind
):
    primary = sources.get(primary, primary)
    with setting(spark, "spark.sql.files.ignoreCorruptFiles", "true"):
        result, source, outage = load_with_fallback(
            spark, primary, "depot.spare", consume=total
        )
    assert (result, source, outage.kind) == (201, "fallback", kind)
    assert outage.message in caplog.messages[-1]


def test_externally_rewritten_table_is_refreshed(spark, sources, tmp_path):
    spark.catalog.createTable(
        "depot.rewritten", write_parquet_folder(tmp_path / "table", range(3))
    )
    assert spark.table("depot.rewritten").count() == 3
    pd.DataFrame({"id": range(50)}).to_parquet(tmp_path / "table" / "part-0.parquet")
    assert (
        load_with_fallback(
            spark, "depot.rewritten", sources["spare"], consume=total
        ).result
        == 1225
    )


@pytest.mark.parametrize(
    ("query", "message"),
    [
        ("SELECT raise_error('no space left on device') FROM {rows}", "no space"),
        ("SELECT 1 / id FROM {rows}", "DIVIDE_BY_ZERO"),
        ("SELECT torque FROM {rows}", "UNRESOLVED_COLUMN"),
        (
            "SELECT * FROM {rows} JOIN no_such_table USING (id)",
            "TABLE_OR_VIEW_NOT_FOUND",
        ),
        ("SELECT * FROM {rows} JOIN depot.bad_part USING (id)", "FAILED_READ_FILE"),
    ],
)
def test_unrelated_errors_propagate_without_fallback(spark, sources, query, message):
    attempted_sources = []

    def consume(rows, source):
        attempted_sources.append(source)
        return spark.sql(query, rows=rows).collect()

    with pytest.raises((PySparkException, Py4JJavaError), match=message):
        load_with_fallback(spark, sources["sound"], sources["spare"], consume=consume)
    assert attempted_sources == ["primary"]


def test_out_of_memory_during_read_is_not_classified_as_corruption(spark):
    jvm = spark.sparkContext._jvm

    def make_read_error(cause):
        errors = jvm.org.apache.spark.sql.errors.QueryExecutionErrors
        return Py4JJavaError(
            "made up for the test", errors.cannotReadFilesError(cause, "/cars")
        )

    assert (
        classify_failure(make_read_error(jvm.java.io.EOFException())).kind == "corrupt"
    )
    assert classify_failure(make_read_error(jvm.java.lang.OutOfMemoryError())) is None


def test_error_reports_each_failure_when_no_source_is_readable(spark, sources):
    with pytest.raises(
        SourceError, match=r"neither no_such_table \(unknown: .* nor .*\(corrupt: "
    ):
        load_with_fallback(spark, "no_such_table", sources["bad_part"])
    with pytest.raises(SourceError, match=r"no fallback \(missing: "):
        load_with_fallback(spark, "depot.gone", None)


def test_relative_path_is_not_treated_as_table_name(spark):
    local_path = next(
        name for name in os.listdir() if name.replace(".", "_").isidentifier()
    )
    assert not is_table_name(spark, local_path) and not is_table_name(
        spark, "data/cars"
    )
    assert is_table_name(spark, "no_such_database.parquet")
