import numpy as np
import pandas as pd

from sparkcurves.plans import makers
from tests.support import brute_force as brute
from tests.support.frames import assert_rows_equal


def test_quadratic_by_maker_matches_independent_fits(spark, data_dir, cars):
    expected = [
        {
            "maker": maker,
            "n_cars": len(maker_cars),
            "x_min": maker_cars.x.min(),
            "x_max": maker_cars.x.max(),
        }
        | brute.raw_polynomial(maker_cars)
        for maker, maker_cars in brute.groups(cars, "maker")
    ]
    assert_rows_equal(makers.quadratic_by_maker(spark, data_dir), expected, atol=1e-11)


def test_cv_select_knots_by_maker(spark, data_dir, cars):
    def cv_mse(maker_cars, k):
        if len(maker_cars) < 10:
            return np.nan
        edges = [
            maker_cars.x.min(),
            *brute.even_knots(maker_cars.x, k),
            maker_cars.x.max(),
        ]
        folds = brute.folds(maker_cars)
        min_distinct = min(
            train.x[train.x.between(*interval)].nunique()
            for train, _ in folds
            for interval in zip(edges, edges[1:])
        )
        return (
            brute.cv_error(brute.spline(edges[1:-1]), folds)
            if min_distinct >= 4
            else np.nan
        )

    knot_counts = range(1, 11)
    expected = [
        brute.flag_best(
            {
                "maker": maker,
                "k": knot_counts,
                "cv_mse": [cv_mse(maker_cars, k) for k in knot_counts],
            },
            "cv_mse",
        )
        for maker, maker_cars in brute.groups(cars, "maker")
    ]
    assert_rows_equal(
        makers.cv_select_knots_by_maker(spark, data_dir), pd.concat(expected)
    )


def test_local_curves_by_maker(spark, data_dir, cars):
    def expected_curve(maker, maker_cars):
        grid = pd.DataFrame(
            {"maker": maker, "grid_no": range(400), "x0": brute.grid(maker_cars)}
        )
        return grid.assign(fitted=brute.local(1)(maker_cars)(grid.x0))

    expected = pd.concat(
        expected_curve(*group) for group in brute.groups(cars, "maker")
    )
    assert_rows_equal(makers.local_curves_by_maker(spark, data_dir), expected)


def test_smoothing_splines_by_maker(spark, data_dir, cars):
    def expected_rows(maker_cars):
        points = brute.deduplicate_by_x(maker_cars)
        regime = "too_few"
        if len(points) >= 4:
            regime = "cubic" if brute.cubic_meets_budget(points) else "spline"
        fitted = brute.budgeted_spline(maker_cars)(points.x)
        return points[["maker", "horsepower", "mpg"]].assign(
            fitted=fitted, regime=regime
        )

    expected = pd.concat(
        expected_rows(maker_cars) for _, maker_cars in brute.groups(cars, "maker")
    )
    assert_rows_equal(
        makers.smoothing_spline_by_maker(spark, data_dir), expected, rtol=1e-6
    )


def test_sparse_and_unknown_makers_fall_back_to_overall_model(
    spark, data_dir, cars, requests
):
    models = {
        maker: brute.quadratic(maker_cars)
        for maker, maker_cars in cars.groupby("maker")
        if len(maker_cars) >= 30 and maker_cars.x.nunique() >= 3
    }
    expected = [
        maker_requests[["request_id"]].assign(
            model_used="maker" if maker in models else "overall",
            predicted_mpg=models.get(maker, brute.quadratic(cars))(
                maker_requests.horsepower
            ),
        )
        for maker, maker_requests in brute.groups(requests, "maker")
    ]
    assert_rows_equal(makers.predict_by_maker(spark, data_dir), pd.concat(expected))
