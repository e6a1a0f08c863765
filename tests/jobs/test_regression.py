import numpy as np
import pytest

from sparkcurves.operators.curves import Curves
from sparkcurves.plans import regression
from tests.support import brute_force as brute
from tests.support.frames import assert_rows_equal, collect_to_pandas


@pytest.fixture(scope="module")
def knots(cars):
    return brute.even_knots(cars.x, 4)


@pytest.fixture(scope="module")
def spline(cars, knots):
    return brute.spline(knots)(cars)


def test_polynomial_regression(spark, data_dir, cars):
    expected = [
        {"degree": degree, "n_cars": len(cars)}
        | brute.raw_polynomial(cars, degree)
        | {"train_mse": brute.error(brute.spline(degree=degree)(cars), cars)}
        for degree in (1, 2)
    ]
    assert_rows_equal(
        regression.polynomial_regression(spark, data_dir), expected, atol=1e-12
    )


def test_spline_terms_and_saved_model(spark, data_dir, cars, knots, spline, tmp_path):
    terms = collect_to_pandas(
        regression.regression_spline_fit(spark, data_dir, str(tmp_path))
    )
    expected = {
        "term_no": range(8),
        "knot": [*[None] * 4, *knots],
        "n_cars": len(cars),
        "train_mse": brute.error(spline, cars),
    }
    assert_rows_equal(terms.drop(columns="coefficient"), expected)

    x = brute.grid(cars)
    features = np.hstack(
        [x[:, None] ** np.arange(4), np.maximum(x[:, None] - knots, 0) ** 3]
    )
    contributions = features * terms.sort_values("term_no").coefficient.to_numpy()
    tolerance = 1e-9 * np.nan_to_num(np.abs(contributions).max())
    np.testing.assert_allclose(contributions.sum(axis=1), spline(x), atol=tolerance)
    loaded_model = Curves.load(spark, str(tmp_path / "model"))
    assert_rows_equal(
        loaded_model.on_grid(), {"grid_no": range(400), "x": x, "fitted": spline(x)}
    )


def test_spline_predictions(spark, data_dir, cars, requests, spline):
    x = requests.horsepower
    is_extrapolated = (
        (~x.between(cars.x.min(), cars.x.max())).astype(object).where(np.isfinite(x))
    )
    expected = requests[["request_id"]].assign(
        predicted_mpg=spline(x), extrapolated=is_extrapolated
    )
    assert_rows_equal(regression.regression_spline_predict(spark, data_dir), expected)


def test_robust_spline_minimizes_huber_loss(spark, data_dir, cars, knots, spline):
    x0 = brute.grid(cars)
    rmse = brute.error(spline, cars) ** 0.5
    design = brute.basis(cars.x, knots, 3, cars.x)
    y = cars.y.to_numpy()
    fitted, robust_fitted = spline(cars.x), spline(x0)
    for _ in range(300 if rmse > 1e-9 else 0):
        sqrt_weights = np.sqrt(
            1.345 * rmse / np.maximum(np.abs(y - fitted), 1.345 * rmse)
        )
        coefs = np.linalg.lstsq(design * sqrt_weights[:, None], y * sqrt_weights)[0]
        fitted = design @ coefs
        robust_fitted = brute.basis(x0, knots, 3, cars.x) @ coefs
    expected = {
        "grid_no": range(400),
        "x0": x0,
        "plain_fitted": spline(x0),
        "robust_fitted": robust_fitted,
    }
    assert_rows_equal(regression.robust_spline_fit(spark, data_dir), expected)


def test_free_knots_are_a_local_optimum(spark, data_dir, cars, knots):
    def mse(candidate_knots):
        design = brute.basis(cars.x, candidate_knots, 3, cars.x)
        design /= np.maximum(np.linalg.norm(design, axis=0), 1e-300)
        return np.mean((cars.y - design @ np.linalg.lstsq(design, cars.y)[0]) ** 2)

    def is_feasible(candidate_knots):
        return np.diff(
            [cars.x.min(), *candidate_knots, cars.x.max()]
        ).min() >= 0.05 * np.ptp(cars.x)

    result = collect_to_pandas(
        regression.free_knot_spline(spark, data_dir)
    ).sort_values("knot_no")
    if cars.x.nunique() < 8:
        assert result.empty
        return
    fitted_knots = result.knot.to_numpy()
    metrics = {
        "n_cars": len(cars),
        "train_mse": mse(fitted_knots),
        "even_mse": mse(knots),
    }
    assert_rows_equal(result, {"knot_no": range(1, 5), "knot": fitted_knots} | metrics)
    assert is_feasible(fitted_knots) and (result.train_mse <= result.even_mse).all()
    candidates = fitted_knots + 0.01 * np.ptp(cars.x) * np.vstack(
        [np.eye(4), -np.eye(4)]
    )
    for perturbed_knots in filter(is_feasible, candidates):
        assert mse(perturbed_knots) > mse(fitted_knots) * (1 - 1e-5) - 1e-18


def test_additive_model_matches_joint_least_squares_fit(spark, data_dir, cars):
    effect_columns = {
        "horsepower": "horsepower_effect",
        "weight": "weight_effect",
        "model_year": "year_effect",
    }
    train, test = brute.split(cars[np.isfinite(cars[list(effect_columns)]).all(axis=1)])

    def build_features(df, predictor):
        return brute.basis(
            df[predictor], brute.even_knots(train[predictor], 4), 3, train[predictor]
        )[:, 1:]

    result = collect_to_pandas(regression.additive_spline_model(spark, data_dir))
    assert sorted(result.car_id) == sorted(test.car_id) and result.notna().all(
        axis=None
    )
    design = np.hstack(
        [build_features(train, predictor) for predictor in effect_columns]
    )
    coefs, _, rank, _ = np.linalg.lstsq(
        design - design.mean(axis=0), train.y - train.y.mean()
    )
    if rank < len(coefs):
        return
    expected = test[["car_id", "mpg"]].assign(intercept=train.y.mean())
    for (predictor, column), predictor_coefs in zip(
        effect_columns.items(), np.split(coefs, 3)
    ):
        expected[column] = (
            build_features(test, predictor)
            - build_features(train, predictor).mean(axis=0)
        ) @ predictor_coefs
    expected["predicted_mpg"] = expected[["intercept", *effect_columns.values()]].sum(
        axis=1
    )
    assert_rows_equal(result, expected, atol=1e-7)
