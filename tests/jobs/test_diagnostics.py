import numpy as np
import pandas as pd
import pytest

from sparkcurves.plans import diagnostics
from tests.support import brute_force as brute
from tests.support.frames import assert_rows_equal, collect_to_pandas


def make_learners(df) -> dict:
    spline = brute.spline(brute.even_knots(df.x, 4))
    line = brute.spline(degree=1)
    return {"line": line, "quadratic": brute.quadratic, "regression_spline": spline}


@pytest.fixture(scope="module")
def spline(cars):
    return make_learners(cars)["regression_spline"](cars)


@pytest.fixture(scope="module")
def influence(cars):
    """Return the smoother matrix: each car's weight in the fitted value at each grid point."""
    knots = brute.even_knots(cars.x, 4)
    grid_basis, train_basis = (
        brute.basis(x, knots, 3, cars.x) for x in (brute.grid(cars), cars.x)
    )
    return grid_basis @ np.linalg.pinv(train_basis)


def test_training_and_test_errors(spark, data_dir, cars):
    train, test = brute.split(cars)
    expected = [
        (
            model,
            split,
            brute.n_scored(fit(train), split_df),
            brute.error(fit(train), split_df),
        )
        for model, fit in make_learners(train).items()
        for split, split_df in [("train", train), ("test", test)]
    ]
    columns = ["model", "split", "n_scored", "mse"]
    assert_rows_equal(
        diagnostics.mse(spark, data_dir), pd.DataFrame(expected, columns=columns)
    )


def test_clipped_curve(spark, data_dir, cars):
    train, _ = brute.split(cars)
    x0 = brute.grid(train)
    margin = 0.2 * np.ptp(train.y)
    fitted = brute.budgeted_spline(train)(x0)
    clipped = fitted.clip(train.y.min() - margin, train.y.max() + margin)
    expected = {"grid_no": range(400), "x0": x0, "fitted": fitted, "clipped": clipped}
    assert_rows_equal(diagnostics.clip_curve(spark, data_dir), expected, atol=1e-5)


def test_out_of_fold_predictions(spark, data_dir, cars):
    expected = [
        holdout.assign(fold=fold)[["car_id", "fold", "mpg"]].assign(
            quadratic_mpg=brute.quadratic(train)(holdout.x),
            spline_mpg=make_learners(cars)["regression_spline"](train)(holdout.x),
            local_mpg=brute.local(1)(train)(holdout.x),
        )
        for fold, (train, holdout) in enumerate(brute.folds(cars))
    ]
    assert_rows_equal(
        diagnostics.out_of_fold_predictions(spark, data_dir), pd.concat(expected)
    )


def test_learning_curve(spark, data_dir, cars):
    train, test = brute.split(cars)

    def expected_row(pct, name):
        subset = train[: pct * len(train) // 100]
        model = make_learners(train)[name](subset)
        errors = {
            "train_mse": brute.error(model, subset),
            "test_mse": brute.error(model, test),
        }
        return {"pct": pct, "model": name, "n_train": len(subset)} | errors

    expected = [
        expected_row(pct, name)
        for pct in range(20, 101, 20)
        for name in list(make_learners(train))[1:]
    ]
    assert_rows_equal(diagnostics.learning_curve(spark, data_dir), expected)


def test_backtest(spark, data_dir, cars):
    def expected_row(year, test):
        train = cars[cars.model_year < year]
        mse = brute.error(brute.quadratic(train), test)
        return {
            "model_year": year,
            "n_train": len(train),
            "n_test": len(test),
            "test_mse": mse,
        }

    expected = [expected_row(*group) for group in cars.groupby("model_year")]
    assert_rows_equal(diagnostics.backtest_by_model_year(spark, data_dir), expected)


def test_errors_by_segment(spark, data_dir, cars):
    train, test = brute.split(cars)
    fitted = {name: fit(train)(test.x) for name, fit in make_learners(train).items()}
    squared_errors = test.assign(
        **{name: (test.y - values) ** 2 for name, values in fitted.items()}
    )
    segments = squared_errors.groupby(
        ["origin", "model_year"], dropna=False, as_index=False
    )
    expected = segments.agg(
        n_test=("y", "size"),
        quadratic_mse=("quadratic", "mean"),
        spline_mse=("regression_spline", "mean"),
    )
    assert_rows_equal(diagnostics.holdout_error_by_segment(spark, data_dir), expected)


def test_residual_profile(spark, data_dir, cars):
    fitted = {name: fit(cars)(cars.x) for name, fit in make_learners(cars).items()}
    binned = cars.assign(band_start=cars.x // 10 * 10, **fitted)
    bins = binned.groupby("band_start", as_index=False)
    expected = bins.agg(
        n_cars=("y", "size"),
        mean_mpg=("y", "mean"),
        mean_line=("line", "mean"),
        mean_quadratic=("quadratic", "mean"),
        mean_spline=("regression_spline", "mean"),
    )
    assert_rows_equal(diagnostics.residual_profile(spark, data_dir), expected)


def test_residual_outliers(spark, data_dir, cars, spline):
    rmse = brute.error(spline, cars) ** 0.5
    z = (cars.y - spline(cars.x)) / rmse
    expected = cars[["car_id", "horsepower", "mpg"]].assign(fitted=spline(cars.x), z=z)
    is_outlier = (z.abs() > 3) & (rmse > 1e-9)
    assert_rows_equal(
        diagnostics.residual_outliers(spark, data_dir), expected[is_outlier]
    )


def test_confidence_band(spark, data_dir, cars, spline, influence):
    x0 = brute.grid(cars)
    residual_variance = brute.error(spline, cars) * len(cars) / (len(cars) - 8)
    fit_variance = residual_variance * (influence**2).sum(axis=1)
    std_errors = {
        "se_curve": fit_variance**0.5,
        "se_new_car": (fit_variance + residual_variance) ** 0.5,
    }
    expected = {"grid_no": range(400), "x0": x0, "fitted": spline(x0)} | std_errors
    assert_rows_equal(diagnostics.spline_confidence_band(spark, data_dir), expected)


def test_bootstrap_band_matches_sandwich_standard_errors(
    spark, data_dir, cars, spline, influence
):
    band = collect_to_pandas(
        diagnostics.bootstrap_curve_band(spark, data_dir)
    ).sort_values("grid_no")
    x0 = brute.grid(cars)
    assert_rows_equal(
        band.iloc[:, :3], {"grid_no": range(400), "x0": x0, "fitted": spline(x0)}
    )
    assert band.iloc[:, 3:].isna().eq(band.fitted.isna(), axis=0).all(axis=None)

    sandwich_se = np.sqrt(influence**2 @ (cars.y - spline(cars.x)) ** 2)
    is_close = (band.boot_sd / sandwich_se).between(0.75, 1.25)
    for half_width in (band.fitted - band.band_lo, band.band_hi - band.fitted):
        is_close &= (half_width / sandwich_se).between(1.2, 2.9)
    assert (is_close | ~(sandwich_se > 1e-9)).mean() >= 0.8
