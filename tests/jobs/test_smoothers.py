"""Tests for the smoothing spline and kernel regression jobs on the cars table."""

from itertools import product

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from sparkcurves.errors import NotEnoughDataError
from sparkcurves.plans import kernels, smoothing
from tests.support import brute_force as brute
from tests.support import odd_tables
from tests.support.frames import assert_rows_equal, collect_to_pandas


def test_smoothing_spline_rss_equals_budget(spark, data_dir, cars):
    points = brute.deduplicate_by_x(cars)
    result = collect_to_pandas(smoothing.smoothing_spline(spark, data_dir))
    expected = points[["horsepower", "mpg"]].assign(
        fitted=brute.budgeted_spline(cars)(points.x)
    )
    assert_rows_equal(result, expected, rtol=1e-6)
    if not brute.cubic_meets_budget(points):
        assert ((result.mpg - result.fitted) ** 2).sum() == pytest.approx(
            len(points), rel=1e-8
        )


def test_smoothing_spline_requires_four_distinct_values(spark, tmp_path):
    sparse_cars = odd_tables.build()["cars"].filter(
        pc.field("horsepower").isin([70.0, 90.0, 110.0])
    )
    with pytest.raises(NotEnoughDataError, match="4 distinct"):
        smoothing.smoothing_spline(spark, odd_tables.write(tmp_path, cars=sparse_cars))


def test_penalized_splines(spark, data_dir, cars):
    x0 = brute.grid(cars)
    natural_spline = brute.NaturalSpline(cars)
    grid = pd.DataFrame({"log10_lambda": 0, "grid_no": range(400), "x0": x0})
    expected = [
        grid.assign(log10_lambda=p, fitted=natural_spline.curve(10.0**p)(x0))
        for p in (3, 5, 7)
    ]
    assert_rows_equal(
        smoothing.penalized_spline(spark, data_dir), pd.concat(expected), rtol=1e-6
    )


def test_penalized_spline_on_continuous_predictor(spark, data_dir, table):
    cars = brute.usable(table("cars"), "car_id", "weight", "mpg")
    x0 = brute.grid(cars)
    expected = {
        "grid_no": range(400),
        "x0": x0,
        "fitted": brute.penalized_spline(cars, 1e9)(x0),
    }
    assert_rows_equal(
        smoothing.penalized_spline_on_weight(spark, data_dir), expected, rtol=1e-6
    )


def test_penalty_for_target_degrees_of_freedom(spark, data_dir, cars):
    natural_spline = brute.NaturalSpline(cars)

    def expected_row(target):
        if len(natural_spline.x) <= target:
            return {"target_df": target, "penalty": None, "train_mse": None}
        penalty = np.exp(
            -brute.solve_increasing(
                lambda u: natural_spline.df(np.exp(-u)), target, -30, 15
            )
        )
        mse = brute.error(natural_spline.curve(penalty), cars)
        return {"target_df": target, "penalty": penalty, "train_mse": mse}

    expected = [expected_row(target) for target in (4, 6, 8, 12)]
    assert_rows_equal(
        smoothing.penalized_spline_target_df(spark, data_dir), expected, rtol=1e-6
    )


def test_adaptive_splines_meet_continuity_knot_and_rss_constraints(
    spark, data_dir, table
):
    fits = collect_to_pandas(smoothing.adaptive_smoothing_spline(spark, data_dir))
    fits = dict(
        list(fits.sort_values("piece_no").groupby(["predictor", "budget_rule"]))
    )
    assert set(fits) == set(product(["horsepower", "weight"], ["noise", "unit"]))
    for (predictor, rule), segments in fits.items():
        points = brute.deduplicate_by_x(
            brute.usable(table("cars"), "car_id", predictor, "mpg")
        )
        fit = segments.iloc[0]
        starts = segments.x_from.to_numpy()
        assert (fit.n_points, fit.n_knots, fit.budget_met) == (
            len(points),
            len(segments) - 1,
            True,
        )

        coefs = segments[["c0", "c1", "c2", "c3"]].to_numpy().T
        segment_idx = np.searchsorted(starts[1:], points.x, side="right")
        fitted = np.polynomial.polynomial.polyval(
            points.x - starts[segment_idx], coefs[:, segment_idx], False
        )
        assert ((points.y - fitted) ** 2).sum() == pytest.approx(
            fit.rss, rel=1e-6, abs=1e-9
        )
        for order in range(3):
            derivative_coefs = np.polynomial.polynomial.polyder(coefs, order)
            end_values = np.polynomial.polynomial.polyval(
                np.diff(starts), derivative_coefs[:, :-1], False
            )
            np.testing.assert_allclose(
                end_values, derivative_coefs[0, 1:], rtol=1e-6, atol=1e-6
            )
        if rule == "unit":
            assert fit.budget == len(points)
        else:
            assert fit.n_knots <= len(points) / 8


def test_local_predictions(spark, data_dir, cars, requests):
    x = requests.horsepower
    bandwidth = brute.silverman_bandwidth(cars.x)
    expected = requests[["request_id"]].assign(
        n_support=[np.count_nonzero(brute.kernel(cars.x, x0, bandwidth)) for x0 in x],
        linear_mpg=brute.local(1)(cars)(x),
        quadratic_mpg=brute.local(2)(cars)(x),
    )
    assert_rows_equal(kernels.local_polynomial_regression(spark, data_dir), expected)


def test_local_predictions_on_continuous_predictor(spark, data_dir, table):
    cars_with_weight = table("cars")[lambda df: np.isfinite(df.weight)]
    model = brute.local(1)(brute.usable(cars_with_weight, "car_id", "weight", "mpg"))
    expected = cars_with_weight[["car_id", "weight"]].assign(
        predicted_mpg=model(cars_with_weight.weight)
    )
    assert_rows_equal(
        kernels.approx_local_regression(spark, data_dir), expected, rtol=1e-6
    )
