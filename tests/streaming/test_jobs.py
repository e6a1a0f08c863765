"""Tests that streaming jobs match batch results despite late data, duplicates and a crash."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkcurves.functions.kernel import KERNELS
from sparkcurves.streaming import jobs, sinks
from tests.support import brute_force as brute
from tests.support import odd_tables
from tests.support.frames import assert_rows_equal, collect_to_pandas


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    [commits_dir] = output_dir.glob("*/checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def stream(spark, data_dir, tmp_path):
    """Run a job on half of a table, simulate a crash, then restart it with the other half."""

    def run(job, table_name: str):
        rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        args = spark, data_dir, str(tmp_path / "output")
        pq.write_table(rows[len(rows) // 2 :], input_dir / "early.parquet")
        job(*args, inbox=str(input_dir))
        delete_last_commit(tmp_path / "output")
        pq.write_table(rows[: len(rows) // 2], input_dir / "late.parquet")
        return job(*args, inbox=str(input_dir))

    return run


def expected_smoothed_curves(
    samples: pd.DataFrame, key: str, grid: range, bandwidth: float, output_col: str
):
    return pd.concat(
        pd.DataFrame({key: value, "t0": grid, "n_samples": len(group)}).assign(
            **{
                output_col: brute.weighted_means(
                    brute.kernel(group.x, grid, bandwidth), group.y
                )
            }
        )
        for value, group in samples.groupby(key)
    )


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    text = "\n".join(
        line or ""
        for lines in odd_tables.EDGE_CASE_LINES.values()
        for line in lines * 2
    )
    (input_dir / "first.csv").write_text(text, encoding="utf-8")
    jobs.stream_csv_ingest(spark, str(input_dir), str(output_dir))
    delete_last_commit(output_dir)
    (input_dir / "second one.csv").write_text(text, encoding="utf-8")
    records = collect_to_pandas(
        jobs.stream_csv_ingest(spark, str(input_dir), str(output_dir))
    )
    rows_per_file = 2 * len(odd_tables.EDGE_CASE_LINES["complete"])
    assert records.file_name.value_counts().to_dict() == {
        "first.csv": rows_per_file,
        "second one.csv": rows_per_file,
    }


def test_requests_are_scored_exactly_once_with_one_saved_model(
    stream, cars, requests, tmp_path
):
    spline = brute.spline(brute.even_knots(cars.x, 4))(cars)
    expected = requests[["request_id"]].assign(
        request_day=requests.requested_at.dt.date,
        predicted_mpg=spline(requests.horsepower),
    )
    assert_rows_equal(stream(jobs.stream_score_requests, "score_requests"), expected)
    assert len(list((tmp_path / "output" / "model").glob("v*"))) == 1


def test_incremental_spline_refit_matches_batch_fit(stream, cars):
    spline = brute.spline([100, 150, 200, 250])(cars)
    x0 = np.arange(50, 301, 10)
    expected = pd.DataFrame({"x0": x0, "fitted": spline(x0), "n_cars": len(cars)})
    expected["train_mse"] = brute.error(spline, cars)
    assert_rows_equal(stream(jobs.stream_spline_refit, "cars"), expected)


def test_spline_is_identifiable_once_data_covers_all_knots(spark, tmp_path):
    x = np.arange(40.0, 320)
    cars = pd.DataFrame({"car_id": range(len(x)), "horsepower": x, "mpg": 8 + 1700 / x})
    (tmp_path / "cars.parquet").mkdir()
    cars[x < 240].to_parquet(tmp_path / "cars.parquet" / "weak.parquet")
    args = spark, str(tmp_path), str(tmp_path / "output")
    assert collect_to_pandas(jobs.stream_spline_refit(*args)).fitted.isna().all()

    # Delete the first file so its rows can only contribute through the stream's stored aggregates.
    (tmp_path / "cars.parquet" / "weak.parquet").unlink()
    cars[x >= 240].to_parquet(tmp_path / "cars.parquet" / "strong.parquet")
    model = collect_to_pandas(jobs.stream_spline_refit(*args))
    spline = brute.spline([100, 150, 200, 250])(
        brute.usable(cars, "car_id", "horsepower", "mpg")
    )
    np.testing.assert_allclose(model.fitted, spline(model.x0), equal_nan=False)


def test_late_data_updates_weekly_fits(stream, cars):
    dated_cars = cars.dropna(subset="tested_at")
    week_starts = dated_cars.tested_at.dt.to_period("W").dt.start_time.dt.date
    expected = [
        {"week_start": week_start, "n_cars": len(group)} | brute.raw_polynomial(group)
        for week_start, group in dated_cars.groupby(week_starts)
    ]
    assert_rows_equal(stream(jobs.stream_weekly_quadratic, "cars"), expected)


def test_error_monitor_deduplicates_estimates(stream, table):
    estimates = table("mpg_estimates").drop_duplicates("estimate_id")
    estimates = estimates.merge(table("cars"), on="car_id", how="left")
    expected = (
        estimates.assign(
            estimate_day=estimates.estimated_at.dt.date,
            missing=~np.isfinite(estimates.claimed_mpg),
            squared=((estimates.claimed_mpg - estimates.mpg) ** 2).replace(
                np.inf, np.nan
            ),
        )
        .groupby(["estimate_day", "estimator"], dropna=False, as_index=False)
        .agg(
            n_estimates=("missing", "size"),
            n_missing=("missing", "sum"),
            n_scored=("squared", "count"),
            mse=("squared", "mean"),
        )
    )
    assert_rows_equal(stream(jobs.stream_error_monitor, "mpg_estimates"), expected)


def test_unit_curves_match_batch_result(stream, samples):
    expected = expected_smoothed_curves(
        samples, "unit_id", range(0, 61, 5), 2, "smooth"
    )
    assert_rows_equal(stream(jobs.stream_unit_curves, "curve_samples"), expected)


def test_late_data_updates_daily_pooled_means(stream, samples):
    dated_samples = samples.assign(sample_day=samples.sampled_at.dt.date)
    expected = expected_smoothed_curves(
        dated_samples, "sample_day", range(61), 1, "mean_curve"
    )
    assert_rows_equal(stream(jobs.stream_pooled_mean, "curve_samples"), expected)


@pytest.mark.parametrize("job", [jobs.stream_weekly_quadratic, jobs.stream_unit_curves])
def test_empty_input_directory_returns_empty_table(spark, data_dir, tmp_path, job):
    assert job(spark, data_dir, inbox=str(tmp_path)).isEmpty()


def write_sample_batch(
    input_dir: Path, first_id: int, unit_ids: range, t: float = 5, reading: float = 1
) -> None:
    input_dir.mkdir(exist_ok=True)
    samples = pd.DataFrame(
        {"sample_id": first_id + np.array(unit_ids), "unit_id": unit_ids}
    )
    samples.assign(t=float(t), reading=float(reading)).to_parquet(
        input_dir / f"{first_id}.parquet"
    )


@contextmanager
def unreadable(paths: list[Path]) -> Iterator[None]:
    original_contents = {path: path.read_bytes() for path in paths}
    # Deliberately corrupt the files so that any attempt to read them fails.
    for path in paths:
        path.write_text("not Parquet")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def test_micro_batch_writes_only_updated_curves_without_reading_table(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_dir = tmp_path / "unit_curves" / "table"

    def run():
        options = {"inbox": str(input_dir), "kernel": KERNELS["triangular"]}
        return jobs.stream_unit_curves(spark, str(tmp_path), str(tmp_path), **options)

    write_sample_batch(input_dir, 0, range(500))
    run()
    write_sample_batch(input_dir, 1000, range(100), t=6, reading=4)
    existing_files = list(table_dir.rglob("*.parquet"))
    with unreadable(existing_files):
        run()

    assert (
        existing_files
        and len(pd.read_parquet(next(table_dir.glob("*1-changes/v*")))) == 100 * 13
    )
    expected = [
        (unit, 5, 2, 2.0) if unit < 100 else (unit, 5, 1, 1.0) for unit in range(500)
    ]
    assert sorted(run().where("smooth IS NOT NULL").collect()) == expected


def test_small_micro_batch_reads_only_affected_bucket(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"

    def run():
        return sinks.aggregate_incrementally(
            spark.readStream.schema("unit_id long").parquet(str(input_dir)),
            str(output_dir),
            keys=["unit_id"],
            summarize=lambda batch: batch.groupBy("unit_id").count(),
            merge={"count": F.sum("count")},
            results={},
        )

    write_sample_batch(input_dir, 0, range(500))
    run()
    write_sample_batch(input_dir, 1000, range(7, 8))
    affected_bucket = spark.sql(f"SELECT pmod(hash(7L), {sinks.NUM_BUCKETS})").first()[
        0
    ]
    existing_files = output_dir.rglob("bucket=*/*.parquet")
    unaffected_files = [
        path
        for path in existing_files
        if path.parent.name != f"bucket={affected_bucket}"
    ]
    assert len(unaffected_files) >= sinks.NUM_BUCKETS - 1
    with unreadable(unaffected_files):
        run()
    assert dict(run().collect()) == dict.fromkeys(range(500), 1) | {7: 2}
