import numpy as np
import pandas as pd
import pytest

from sparkcurves.operators.observations import to_observations
from sparkcurves.operators.study import Study
from tests.support import brute_force as brute
from tests.support.frames import assert_rows_equal, collect_to_pandas, to_spark

# Cross-validation MSE of part price on size for 1 to 10 knots, computed independently of the library.
PRICE_ERRORS = [
    34.262973,
    35.384808,
    35.330308,
    35.582085,
    35.613189,
    35.830952,
    35.425031,
    36.057682,
    36.833765,
    36.787790,
]


def test_selects_fewest_knots_when_data_has_no_signal(spark, sample_dir):
    parts = spark.read.parquet(f"{sample_dir}/part.parquet")
    scores = Study(
        to_observations(parts, "p_partkey", "p_size", "p_retailprice")
    ).knot_scores()
    expected = {
        "k": range(1, 11),
        "cv_mse": PRICE_ERRORS,
        "is_best": [True] + [False] * 9,
    }
    assert_rows_equal(scores.drop("rep"), expected, atol=1e-6)


def test_holdout_rows_do_not_leak_into_knots_or_tuning_scores(spark, cars):
    train, test = brute.split(cars[["id", "x", "y"]])
    perturbed = pd.concat([train, test.assign(x=test.x * 50, y=-test.y)])
    baseline = Study(to_spark(spark, pd.concat([train, test]))).knot_scores()
    assert_rows_equal(
        Study(to_spark(spark, perturbed)).knot_scores(), collect_to_pandas(baseline)
    )


def test_ties_between_exact_fits_select_first_listed_model(spark):
    x = np.resize(np.arange(40.0, 100), 600)
    rows = pd.DataFrame({"id": range(len(x)), "x": x, "y": 50 - 0.3 * x})
    leaderboard = collect_to_pandas(
        Study(to_spark(spark, rows)).leaderboard()
    ).set_index("model")
    assert leaderboard.test_mse.tolist() == [0] * 4
    assert leaderboard.index[leaderboard.is_best].tolist() == ["quadratic"]
    assert leaderboard.setting.dropna().to_dict() == {
        "regression_spline": 1,
        "local": 1,
    }


def test_constant_predictor_yields_null_scores_for_all_models(spark):
    study = Study(spark.range(50).selectExpr("id", "110.1D AS x", "double(id) AS y"))
    leaderboard = study.leaderboard().select(
        "setting", "n_scored", "test_mse", "is_best"
    )
    assert leaderboard.collect() == [(None, 0, None, False)] * 4
    with pytest.raises(ValueError, match="must be one of"):
        study.refit("cubic", None)
