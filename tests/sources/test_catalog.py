import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkcurves.errors import CatalogError
from sparkcurves.sources.catalog import publish_table
from sparkcurves.sources.publishing import list_committed_versions

parametrize_formats = pytest.mark.parametrize("file_format", ["parquet", "csv"])


@pytest.fixture
def name(tmp_path) -> str:
    return tmp_path.name


@parametrize_formats
def test_all_sessions_read_only_the_latest_version(spark, tmp_path, name, file_format):
    first_df = publish_table(
        spark.range(3), name, str(tmp_path / "it's here"), file_format
    )
    publish_table(spark.range(2, 7), name, str(tmp_path / "it's here"), file_format)
    for session in (spark, spark.newSession()):
        assert session.sql(f"SELECT count(*), sum(id) FROM {name}").first() == (5, 20)
    assert first_df.count() == 3


@parametrize_formats
def test_table_round_trip_preserves_values(spark, tmp_path, name, file_format):
    texts = [None, "", " ", '"', "a,b", "a\nb", "a\r\nb", "\\", "null", "改"]
    rows = [(i, text, 0.1**i) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "number int, `free text` string, value double")
    assert sorted(publish_table(df, name, str(tmp_path), file_format).collect()) == rows
    assert publish_table(df.limit(0), name, str(tmp_path), file_format).collect() == []


def test_new_version_is_created_only_when_rows_change(spark, tmp_path, name):
    def publish_and_count_versions(*rows: tuple) -> int:
        publish_table(
            spark.createDataFrame(rows, "a string, b string"), name, str(tmp_path)
        )
        return len(list_committed_versions(spark, str(tmp_path)))

    assert (
        publish_and_count_versions(("x", None), ("y", "z"))
        == publish_and_count_versions(("y", "z"), ("x", None))
        == 1
    )
    spark.sql(f"DROP TABLE {name}")
    assert publish_and_count_versions(("x", None), ("y", "z")) == 1
    assert len(pd.read_parquet(tmp_path)) == spark.table(name).count() == 2
    assert publish_and_count_versions((None, "x"), ("y", "z")) == 2
    assert publish_and_count_versions(("null", "x"), ("y", "z")) == 3


def test_failed_publish_leaves_table_unchanged(spark, tmp_path, name):
    publish_table(spark.range(3), name, str(tmp_path))
    failing_df = spark.range(9).withColumn(
        "checked", F.assert_true(F.col("id") < 8).cast("int")
    )
    with pytest.raises(PySparkException):
        publish_table(failing_df, name, str(tmp_path))
    assert sorted(spark.table(name).collect()) == [(0,), (1,), (2,)]


def test_schema_format_and_location_can_change(spark, tmp_path, name):
    first_df = publish_table(spark.range(3), name, str(tmp_path / "first"))
    wider_df = spark.range(1).selectExpr("id", "'new' AS label")
    for folder, file_format in [
        ("first", "parquet"),
        ("first", "csv"),
        ("second", "csv"),
    ]:
        table = publish_table(wider_df, name, str(tmp_path / folder), file_format)
        assert table.collect() == [(0, "new")]
        assert all(
            f"/{folder}/" in file and file_format in file for file in table.inputFiles()
        )
    assert first_df.count() == 3


def test_unrelated_tables_and_views_are_not_overwritten(spark, tmp_path, name):
    spark.range(3).write.saveAsTable(name)
    spark.range(3).createTempView(f"{name}_view")
    for existing_name in (name, f"{name}_view"):
        with pytest.raises(CatalogError, match="not published by this library"):
            publish_table(spark.range(9), existing_name, str(tmp_path))
        assert spark.table(existing_name).count() == 3 and not list(tmp_path.iterdir())
