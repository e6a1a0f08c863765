"""Tests for jobs that load, publish or update stored tables."""

from importlib.resources import files

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from sparkcurves.errors import SourceError
from sparkcurves.plans import (
    estimates,
    loading,
    preparation,
    revisions,
    studies,
    trials,
)
from sparkcurves.sources.publishing import POINTER_FILE, current_version_path
from sparkcurves.sources.tables import load_cars
from tests.support import brute_force as brute
from tests.support import odd_tables
from tests.support.frames import assert_rows_equal, collect_to_pandas, run_sql

MERGE_CARS_SQL = (
    files("sparkcurves.plans") / "sql" / "merge_car_revisions.sql"
).read_text()


def refit_maker_models(data_dir: str) -> list[dict]:
    cars = brute.usable(
        run_sql(MERGE_CARS_SQL, data_dir), "car_id", "horsepower", "mpg"
    )
    return [
        {"maker": maker, "n_cars": len(maker_cars)} | brute.raw_polynomial(maker_cars)
        for maker, maker_cars in brute.groups(cars, "maker")
    ]


def test_model_refresh_matches_full_refit_and_is_idempotent(spark, data_dir, tmp_path):
    expected = refit_maker_models(data_dir)
    assert_rows_equal(
        revisions.refresh_maker_models(spark, data_dir, str(tmp_path)), expected
    )
    written_paths = set(tmp_path.rglob("*"))
    assert_rows_equal(
        revisions.refresh_maker_models(spark, data_dir, str(tmp_path)), expected
    )
    assert set(tmp_path.rglob("*")) == written_paths


def test_only_changed_makers_are_rewritten(spark, tmp_path):
    tables = odd_tables.build()
    deleted_ids = tables["cars"].filter(pc.field("maker") == "One")["car_id"]
    deletions = tables["car_revisions"].filter(pc.field("car_id").isin(deleted_ids))
    input_dir = odd_tables.write(tmp_path, car_revisions=deletions)
    result = collect_to_pandas(
        revisions.refresh_maker_models(spark, input_dir, str(tmp_path / "out"))
    )
    assert "One" not in set(result.maker) and "Alder" in set(result.maker)
    [changes_dir] = (tmp_path / "out").glob("makers/models/*-changes")
    assert pd.read_parquet(changes_dir).maker.tolist() == ["One"]


def test_merge_handles_out_of_order_and_redelivered_revisions(spark, tmp_path):
    newest_first = odd_tables.build()["car_revisions"].sort_by(
        [("revised_at", "descending")]
    )
    expected = run_sql(MERGE_CARS_SQL, odd_tables.write(tmp_path))
    output_dir = str(tmp_path / "out")
    for i, batch in enumerate([newest_first[:50], newest_first[50:], newest_first]):
        (batch_dir := tmp_path / f"delivery{i}").mkdir()
        odd_tables.write(batch_dir, car_revisions=batch)
        result = revisions.merge_car_revisions(spark, str(batch_dir), output_dir)
    assert_rows_equal(result, expected)
    assert len(list((tmp_path / "out" / "observations").iterdir())) == 3


def test_republishing_overwrites_output(spark, data_dir, table, tmp_path):
    (earlier_dir := tmp_path / "earlier").mkdir()
    odd_tables.write(earlier_dir, trial_scores=odd_tables.build()["trial_scores"][:9])
    for input_dir in (str(earlier_dir), data_dir, data_dir):
        result = loading.write_results(spark, input_dir, str(tmp_path), "logged")
    assert result.count() == 2 * len(table("trial_scores"))
    for name in ("logged.scores_parquet", "logged.scores_csv"):
        assert spark.newSession().table(name).count() == len(table("trial_scores"))
    headers = {
        part.read_text().partition("\n")[0]
        for part in tmp_path.glob("scores_csv/*/*.csv")
    }
    assert headers == {"study_id,rep,model,mse"}

    parquet_dir, csv_dir = (
        table_dir / (table_dir / POINTER_FILE).read_text()
        for table_dir in (tmp_path / "scores_parquet", tmp_path / "scores_csv")
    )
    assert (parquet_dir.name, len(pd.read_parquet(parquet_dir))) == (
        "v000002",
        len(table("trial_scores")),
    )
    assert sum(len(pd.read_csv(part)) for part in csv_dir.glob("*.csv")) == len(
        table("trial_scores")
    )


def test_audit_quarantines_incomplete_and_malformed_lines(spark, tmp_path):
    loading.csv_file_audit(spark, odd_tables.write(tmp_path), str(tmp_path / "out"))
    quarantine = pd.read_parquet(tmp_path / "out" / "quarantine")
    assert list(quarantine) == ["line_id", "file_name", "raw_line", "line_class"]
    rejected = {
        name: set(odd_tables.EDGE_CASE_LINES[name])
        for name in ("incomplete", "malformed")
    }
    assert quarantine.groupby("line_class").raw_line.agg(set).to_dict() == rejected


def test_split_writes_train_and_test_partitions(spark, data_dir, cars, tmp_path):
    preparation.train_test_split(spark, data_dir, str(tmp_path))
    version_path = current_version_path(spark, str(tmp_path / "cars"))
    for name, rows in zip(["train", "test"], brute.split(cars)):
        assert set(
            collect_to_pandas(spark.read.parquet(f"{version_path}/split={name}")).car_id
        ) == set(rows.id)


def test_corrupt_primary_falls_back_to_csv_directory(spark, tmp_path):
    # Simulate a corrupt table.
    (tmp_path / "cars.parquet").write_text("this is not Parquet")
    (tmp_path / "exports").mkdir()
    complete = "20,4,100,90,2500,15,2010,1,a"
    incomplete = "?,4,100,90,2500,15,2010,1,b"
    lines = [odd_tables.HEADER, complete, complete, incomplete]
    (tmp_path / "exports" / "cars.csv").write_bytes("\r\n".join(lines).encode())
    df, source, _ = load_cars(
        spark, str(tmp_path / "cars.parquet"), str(tmp_path / "exports")
    )
    assert source == "fallback"
    assert (
        collect_to_pandas(df).model_name.tolist() == ["a", "a"]
        and collect_to_pandas(df).car_id.is_unique
    )


def test_fallback_is_not_read_when_primary_is_available(spark, data_dir, tmp_path):
    loaded = load_cars(spark, f"{data_dir}/cars.parquet", str(tmp_path / "absent"))
    assert loaded.source == "primary"


def test_load_raises_when_both_sources_are_missing(spark, tmp_path):
    with pytest.raises(SourceError, match="neither"):
        load_cars(spark, str(tmp_path / "absent"), str(tmp_path / "absent.parquet"))


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, table):
    claims = (
        table("mpg_estimates")
        .drop_duplicates("estimate_id")
        .merge(table("cars"), on="car_id")
    )
    claims["error"] = (claims.claimed_mpg - claims.mpg).abs()
    errors = dict(brute.groups(claims[np.isfinite(claims.error)], "estimator"))
    result = collect_to_pandas(estimates.approx_error_box_stats(spark, data_dir))
    assert len(result) == len(errors)
    for row in result.itertuples():
        ordered = np.sort(errors[row.estimator].error)
        assert (row.n_scored, row.min_error, row.max_error) == (
            len(ordered),
            *ordered[[0, -1]],
        )
        quantiles = {0.25: row.q1, 0.5: row.median_error, 0.75: row.q3, 0.99: row.p99}
        for level, value in quantiles.items():
            ranks = 1 + np.flatnonzero(ordered == value)
            assert (
                np.abs(ranks - level * len(ordered)).min() <= 0.001 * len(ordered) + 1
            )


def test_single_corrupt_part_file_triggers_fallback(spark, data_dir, table, tmp_path):
    (primary := tmp_path / "cars").mkdir()
    table("cars")[["car_id", "horsepower", "mpg"]].to_parquet(
        primary / "part-0.parquet"
    )
    # Simulate a corrupt part file.
    (primary / "part-1.parquet").write_text("this is not Parquet")
    fallback = f"{data_dir}/car_csv_lines.parquet"
    assert load_cars(spark, str(primary), fallback).source == "fallback"
    options = {"repetitions": 1, "output_dir": str(tmp_path), "fallback": fallback}
    studies.run_study(spark, str(primary), **options)
    sizes = pd.read_parquet(tmp_path / "sizes").iloc[0]
    assert (sizes.loaded_from, sizes.primary_outage) == ("fallback", "corrupt")
    assert "part-1.parquet" in sizes.primary_error


def test_csv_car_ids_are_independent_of_file_layout(spark, tmp_path):
    lines = [f"{i % 7},4,100,90,2500,15,2010,1,a" for i in range(20)]
    lines += lines[:1] * 25_000

    def write_and_load(name: str, *contents: list[str]) -> pd.DataFrame:
        (tmp_path / name).mkdir()
        for i, file_lines in enumerate(contents):
            (tmp_path / name / f"{i}.csv").write_text(
                "\n".join([odd_tables.HEADER, *file_lines])
            )
        return collect_to_pandas(
            load_cars(spark, str(tmp_path / "absent"), str(tmp_path / name)).result
        )

    single_file_cars = write_and_load("together", lines)
    assert single_file_cars.car_id.nunique() == len(lines)
    assert_rows_equal(
        write_and_load("apart", lines[:9:-1], lines[:10]), single_file_cars
    )


def test_outlier_counts_match_stored_box_stats(spark, data_dir, tmp_path):
    outliers = collect_to_pandas(trials.box_outliers(spark, data_dir, str(tmp_path)))
    box_stats = pd.read_parquet(tmp_path / "boxes").set_index(["study_id", "family"])
    counts = outliers.groupby(["study_id", "family"]).size().to_dict()
    assert counts and counts == box_stats.n_outliers[box_stats.n_outliers > 0].to_dict()
