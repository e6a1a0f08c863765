"""Job tests on small synthetic inputs with hand-computed expected results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkcurves.plans import estimates, kernels, preparation, trials
from tests.support.frames import assert_rows_equal

NAN, INF = math.nan, math.inf


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on tables given as dicts of columns."""

    def run_job(job, **tables: dict[str, list]):
        for name, columns in tables.items():
            pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
        return job(spark, str(tmp_path))

    return run_job


def make_samples(*rows: tuple[int, int, float, float]) -> dict[str, list]:
    return dict(zip(["sample_id", "unit_id", "t", "reading"], map(list, zip(*rows))))


# Three units with constant curves of 2, 4 and 12 around minute 30. Sample 3 is duplicated.
CONSTANT_TIME_SAMPLES = make_samples(
    (0, 1, 30.0, 1.0), (1, 1, 30.0, 3.0), (2, 2, 30.0, 4.0), *[(3, 3, 30.0, 12.0)] * 2
)


def test_kernel_weights(run):
    cars = {
        "car_id": list(range(32)),
        "horsepower": [100.0, 102.0] * 16,
        "mpg": [20.0] * 32,
    }
    expected = {
        "grid_no": [0, 0],
        "horsepower": [100, 102],
        "x0": [100, 100],
        "n_cars": [16, 16],
        "kernel_weight": [1, math.exp(-((2 / 0.53) ** 2) / 2)],
    }
    assert_rows_equal(
        run(kernels.gaussian_kernel_weights, cars=cars).filter("grid_no = 0"), expected
    )


def scores(model: str, errors: list[float]) -> list[tuple]:
    return [(1, rep, model, error) for rep, error in enumerate(errors)]


def logged(rows: list[tuple]) -> dict[str, list]:
    return dict(zip(["study_id", "rep", "model", "mse"], map(list, zip(*rows))))


def test_paired_differences(run):
    rows = scores("regression_spline", [1.0, 5.0, 9.0])
    rows += scores("smoothing_spline", [7.0, NAN, 4.0])
    rows += scores("local", [5.0, 5.0, 3.0]) + scores("quadratic", [2.0])
    expected = {
        "study_id": [1] * 3,
        "family_a": ["basis", "basis", "local"],
        "family_b": ["local", "polynomial", "polynomial"],
        "n_pairs": [3, 1, 1],
        "wins_a": [1, 1, 0],
        "wins_b": [1, 0, 1],
        "mean_diff": [-1, -1, 3],
        "se_diff": [math.sqrt(7 / 3), None, None],
    }
    assert_rows_equal(
        run(trials.paired_family_comparison, trial_scores=logged(rows)), expected
    )


def test_outliers_are_strictly_outside_iqr_fences(run):
    # The quartiles are 10 and 12, so the 1.5 * IQR fences are 7 and 15.
    rows = scores("local", [6.0, 7.0, 10.0, 11.0, 11.0, 11.0, 12.0, 16.0, 16.0])
    expected = {
        "study_id": [1] * 3,
        "family": ["local"] * 3,
        "rep": [0, 7, 8],
        "mse": [6, 16, 16],
        "side": ["low", "high", "high"],
    }
    assert_rows_equal(run(trials.box_outliers, trial_scores=logged(rows)), expected)


def test_masked_mse(run):
    mpg_estimates = {
        "estimate_id": [0, 0, 1, 2, 3, 4, 5],
        "car_id": [1, 1, 1, 1, 2, 9, 1],
        "estimator": ["a"] * 6 + [None],
        "claimed_mpg": [21.0, 21.0, 17.0, INF, 30.0, 30.0, None],
    }
    cars = {"car_id": [1, 2], "mpg": [20.0, NAN]}
    expected = {
        "estimator": ["a", None],
        "n_estimates": [5, 1],
        "n_matched": [3, 1],
        "n_scored": [2, 0],
        "mse": [5, None],
    }
    assert_rows_equal(
        run(estimates.masked_mse, cars=cars, mpg_estimates=mpg_estimates), expected
    )


def test_drop_missing_applies_both_cleaning_rules(run):
    cars = {
        "car_id": [1, 2, 3, 4],
        "horsepower": [INF, 90.0, NAN, 90.0],
        "mpg": [20.0, 20.0, 20.0, None],
        "maker": ["?", None, "a", "a"],
    }
    expected = {
        "rule_name": ["model_columns"] * 2 + ["all_columns"],
        "car_id": [1, 2, 1],
    }
    assert_rows_equal(run(preparation.drop_missing, cars=cars), expected)


def test_knots_are_uniformly_spaced_over_value_range(run):
    cars = {
        "car_id": [1, 2, 3, 4],
        "horsepower": [60.0, 60.0, 150.0, 70.0],
        "mpg": [20.0] * 4,
        "maker": ["a", "a", "a", None],
    }
    expected = {
        "maker": ["a", "a", None, None],
        "k": [2] * 4,
        "knot_no": [1, 2, 1, 2],
        "knot": [90, 120, 70, 70],
    }
    assert_rows_equal(
        run(preparation.equispaced_knots, cars=cars).filter("k = 2"), expected
    )
