"""Tests that outliers outside a model's training and test sets do not affect its errors."""

import numpy as np
import pandas as pd
import pytest

from sparkcurves.operators.designs import QUADRATIC, cubic_spline
from sparkcurves.operators.validation import backtest, compute_errors_by_training_size
from tests.support import brute_force as brute
from tests.support.frames import assert_rows_equal, to_spark


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(12)
    x = rng.integers(45, 300, 900).astype(float)
    y = rng.normal(8 + 1700 / x, 3)
    return pd.DataFrame(
        {"id": range(900), "x": x, "y": y, "year": rng.integers(0, 4, 900)}
    )


@pytest.mark.parametrize("wild", [{"x": [-99_999.0, 99_999.0]}, {"y": [20.0, 1e12]}])
def test_backtest_is_unaffected_by_outliers_in_later_periods(spark, rows, wild):
    rows = pd.concat(
        [rows, rows[:2].assign(id=[-1, -2], year=2, **wild)], ignore_index=True
    )
    expected = [
        {
            "year": year,
            "n_train": len(train := rows[rows.year < year]),
            "n_test": len(test),
            "test_mse": brute.error(brute.quadratic(train), test),
        }
        for year, test in rows.groupby("year")
    ]
    assert_rows_equal(backtest(to_spark(spark, rows), "year"), expected, rtol=1e-9)


@pytest.mark.parametrize(
    ("column", "values", "model"),
    [
        ("y", [20, 1e12], cubic_spline(4)),
        ("y", [20, 1e12], QUADRATIC),
        ("x", [-1e5, 1e5], QUADRATIC),
    ],
)
def test_training_subset_is_unaffected_by_excluded_outliers(
    spark, rows, column, values, model
):
    train, test = (part.copy() for part in brute.split(rows))
    train.loc[train.index[-2:], column] = values
    learner = brute.spline(brute.even_knots(train.x, model.k), model.degree)

    def expected_errors(pct: int) -> dict:
        subset = train[: len(train) * pct // 100]
        curve = learner(subset)
        scores = {
            "train_mse": brute.error(curve, subset),
            "test_mse": brute.error(curve, test),
        }
        return {"pct": pct, "model": model.model, "n_train": len(subset)} | scores

    result = compute_errors_by_training_size(
        to_spark(spark, pd.concat([train, test])), [model], [20, 100]
    )
    assert_rows_equal(result, [expected_errors(20), expected_errors(100)], rtol=1e-8)
