import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkcurves.operators import joins, ordering
from sparkcurves.operators.families import against_quartiles
from sparkcurves.operators.joins import SkewSalter, attach, can_broadcast, lookup
from sparkcurves.operators.ordering import (
    amount_up_to,
    compute_exact_quantiles,
    with_position,
)
from sparkcurves.workspace import spread
from tests.support import brute_force as brute
from tests.support.frames import assert_rows_equal, collect_to_pandas, to_spark
from tests.support.sessions import get_physical_plan, setting

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Skewed data where a third of the rows share one hot key and another third have a null key."""
    rng = np.random.default_rng(1)
    keys = ["hot"] * 20_000 + [None] * 20_000 + [f"k{i % 500}" for i in range(20_000)]
    return pd.DataFrame(
        {"id": range(60_000), "key": keys, "x": rng.integers(0, 9000, 60_000)}
    )


@pytest.mark.parametrize("threshold", ["10m", "100"])
def test_broadcast_and_salted_lookups_return_same_rows(spark, skewed, threshold):
    lookup_pdf = (
        skewed[["key"]]
        .drop_duplicates()[:-7]
        .assign(value=lambda keys: keys.index * 2.0)
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, threshold):
        joined = lookup(to_spark(spark, skewed), to_spark(spark, lookup_pdf), ["key"])
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == (
            threshold == "10m"
        )
        assert_rows_equal(joined, skewed.merge(lookup_pdf, how="left"), "id")


def test_salted_lookup_matches_int_and_bigint_join_keys(spark, at_scale):
    df = spark.range(30_000).selectExpr("id", "int(id % 2) AS key")
    lookup_df = spark.range(2).selectExpr("id AS key", "id + 10 AS value")
    assert lookup(df, lookup_df, ["key"]).where("value = key + 10").count() == 30_000


def test_salting_splits_only_hot_keys_into_even_buckets(spark, skewed):
    df = to_spark(spark, skewed)
    bucket_counts = collect_to_pandas(
        df.groupBy("key", SkewSalter(df, ["key"]).pick("id")).count()
    )
    assert bucket_counts["count"].max() <= 1.1 * joins.MIN_ROWS_PER_SALT
    assert len(bucket_counts) < 1.1 * skewed.key.nunique()


def test_lookup_rejects_salt_of_only_join_keys(spark):
    with pytest.raises(ValueError, match="keys alone"):
        lookup(spark.range(3), spark.range(3), ["id"], salt=["id"])


def test_skewed_study_is_distributed_across_partitions(spark, at_scale):
    score_exprs = [
        f"double(id) AS {family}_mse" for family in ("basis", "local", "polynomial")
    ]
    repetitions = spark.range(60_000).selectExpr(
        "1 AS study", "id AS rep", *score_exprs
    )
    with_quartiles = against_quartiles(repetitions, ["study"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        collect_to_pandas(with_quartiles.groupBy("family", "task").count())[
            "count"
        ].max()
        < 60_000 / 2
    )


def test_spread_uses_max_of_shuffle_partitions_and_default_parallelism(spark):
    for shuffle_partitions, expected_partitions in [
        ("4000", 4000),
        ("1", spark.sparkContext.defaultParallelism),
    ]:
        with setting(spark, "spark.sql.shuffle.partitions", shuffle_partitions):
            assert (
                spread(spark.range(3), "id").rdd.getNumPartitions()
                == expected_partitions
            )


def test_can_broadcast_accounts_for_string_and_array_sizes(spark):
    with setting(spark, BROADCAST_THRESHOLD_KEY, "1kb"):
        assert can_broadcast(spark.range(100))
        assert not can_broadcast(spark.range(200))
        assert not can_broadcast(spark.range(1).selectExpr("repeat('a', 2000) AS text"))
        assert not can_broadcast(
            spark.range(1).selectExpr("array(sequence(1, 200)) AS nested")
        )


def test_attach_preserves_exact_constant_values(spark):
    values = (0.1 + 0.2, float("inf"), None, 2**63 - 1, 'a "b"\n')
    summary = spark.createDataFrame(
        [values], "a double, b double, c double, d bigint, e string"
    )
    assert attach(spark.range(1), summary).collect() == [(0, *values)]


def test_attach_adds_nulls_for_empty_summary(spark):
    summary = spark.range(0).withColumnRenamed("id", "value")
    assert attach(spark.range(1), summary).collect() == [(0, None)]


def test_attach_cross_joins_large_candidate_table_in_shards(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_CONSTANT_ROWS", 4)
    joined = attach(
        spark.range(3), spark.range(11).select(F.col("id").alias("candidate"))
    )
    assert sorted(joined.collect()) == list(np.ndindex(3, 11))


def test_positions_are_consecutive_in_groups_spanning_partitions(
    spark, at_scale, skewed
):
    sorted_groups = skewed.sort_values(["x", "id"]).groupby("key", dropna=False)
    expected = skewed.assign(
        pos=sorted_groups.cumcount(), size=sorted_groups.id.transform("size")
    )
    assert_rows_equal(
        with_position(to_spark(spark, skewed), ["x", "id"], ["key"]), expected, "id"
    )


def test_quantiles_are_exact_in_groups_of_any_size(spark, at_scale, skewed):
    levels = {"lowest": 0.0, "tercile": 1 / 3, "middle": 0.5, "highest": 1.0}
    expected = [
        {"key": key}
        | {name: group_pdf.x.quantile(level) for name, level in levels.items()}
        for key, group_pdf in brute.groups(skewed, "key")
    ]
    assert_rows_equal(
        compute_exact_quantiles(to_spark(spark, skewed), "x", levels, ["key"]),
        expected,
        "key",
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_large_groups_sort_only_values_near_quantiles(spark, monkeypatch, threshold):
    rng = np.random.default_rng(2)
    values_by_key = {
        "signed": np.r_[rng.normal(0, 50, 3000), 0.0, -0.0, 5e-324, -1e300, 1e300],
        "tied": np.r_[np.full(900, 7.0), np.full(900, 80.0)],
        "single": [3.0],
        None: rng.lognormal(3, 1, 3000),
    }
    pdf = pd.DataFrame(
        [{"key": key, "x": x} for key, values in values_by_key.items() for x in values]
    )
    nulls_df = spark.sql("SELECT * FROM VALUES ('tied', double(NULL)), ('empty', NULL)")
    levels = {"lowest": 0.0, "tercile": 1 / 3, "middle": 0.5, "highest": 1.0}
    expected = [
        {"key": key}
        | {name: np.quantile(values, level) for name, level in levels.items()}
        for key, values in values_by_key.items()
    ]
    captured_dfs = []
    original_running_totals = ordering.running_totals
    monkeypatch.setattr(ordering, "MAX_GATHERED_VALUES", 100)
    monkeypatch.setattr(
        ordering,
        "running_totals",
        lambda df, *args: captured_dfs.append(df) or original_running_totals(df, *args),
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, threshold):
        actual = compute_exact_quantiles(
            to_spark(spark, pdf).union(nulls_df), "x", levels, ["key"]
        )
        assert_rows_equal(actual, expected, "key")
        assert captured_dfs[0].count() < len(pdf) / 4


def test_cumulative_amount_includes_rows_at_query_point(spark, points):
    amounts_df = to_spark(
        spark, pd.DataFrame({"x": [1.0, 2.0, 2.0], "amount": [10, 1, 2]})
    )
    expected = {"x": [0.0, 1.0, 1.5, 9.0], "amount": [0, 10, 10, 13]}
    assert_rows_equal(amount_up_to(points(0, 1, 1, 1.5, 9), amounts_df), expected)
