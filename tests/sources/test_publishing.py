import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkcurves.errors import SourceError
from sparkcurves.sources import keyed_table
from sparkcurves.sources.keyed_table import KeyedTable
from sparkcurves.sources.publishing import publish, publish_csv, read_published
from tests.support.sessions import setting


def entries(spark, **values):
    rows = [(None if key == "null" else key, value) for key, value in values.items()]
    return spark.createDataFrame(rows, "key string, value int").coalesce(1)


def test_republishing_replaces_table_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("somebody else's file")
    first_df = publish(spark.range(3), str(tmp_path))
    publish(spark.range(5), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 5
    assert first_df.count() == 3 and (tmp_path / "notes.txt").exists()


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
            str(tmp_path),
        )
    assert read_published(spark, str(tmp_path)).count() == 3
    publish(spark.range(4), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 4


def test_success_marker_is_written_regardless_of_cluster_config(spark, tmp_path):
    with setting(spark, "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"):
        publish(spark.range(3), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 3


def test_reading_unpublished_path_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="nothing has been published"):
        read_published(spark, str(tmp_path))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "text",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\\",
        "#",
        "null",
        "改",
    ]
    rows = [(i, text, 0.1**i) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "number int, text string, value double")
    assert sorted(publish_csv(df, str(tmp_path)).collect()) == rows


def test_keyed_table_inserts_updates_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert not table.exists() and table.read() is None
    table.upsert(entries(spark, a=1, b=2, null=3))
    table.upsert(entries(spark, c=4, null=5), deleted=entries(spark, a=0))
    assert dict(table.read().collect()) == {"b": 2, "c": 4, None: 5}
    table.upsert(entries(spark, a=6), deleted=entries(spark, c=0, unknown=0))
    assert dict(table.read().collect()) == {"a": 6, "b": 2, None: 5}
    assert dict(table.read(before=1).collect()) == {"a": 1, "b": 2, None: 3}


def test_upsert_with_same_version_overwrites_it(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(entries(spark, a=1), version=0)
    table.upsert(entries(spark, b=2), version=1)
    table.upsert(entries(spark, c=3), version=1)
    assert sorted(table.read().collect()) == [("a", 1), ("c", 3)]


def test_change_sets_are_compacted_into_new_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 1)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(entries(spark, a=1, b=2))
    table.upsert(entries(spark, c=3))
    table.upsert(entries(spark, c=4), deleted=entries(spark, a=0))
    assert sorted(table.read().collect()) == [("b", 2), ("c", 4)]
    assert all("2-snapshot" in path for path in table.read().inputFiles())


def test_small_change_sets_are_merged_without_rewriting_the_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    filler_df = spark.range(20_000).selectExpr("string(id) AS key", "0 AS value")
    table.upsert(filler_df.union(entries(spark, a=1, b=2)))
    table.upsert(entries(spark, c=3, null=4), deleted=entries(spark, a=0))
    table.upsert(entries(spark, c=5))
    table.upsert(entries(spark, d=6), version=3)
    table.upsert(entries(spark, null=7), version=3)
    table.upsert(entries(spark, e=8))

    assert dict(table.read().filter("value > 0").collect()) == {
        "b": 2,
        "c": 5,
        None: 7,
        "e": 8,
    }
    assert dict(table.read(before=3).filter("value > 0").collect()) == {
        "b": 2,
        "c": 5,
        None: 4,
    }
    version_dirs = {
        path.split("/")[-3].lstrip("0") for path in table.read().inputFiles()
    }
    assert version_dirs == {"-snapshot", "3-since1", "4-changes"}
