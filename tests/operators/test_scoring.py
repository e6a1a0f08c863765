import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkcurves.operators.families import box_figures, verdict
from sparkcurves.operators.joins import attach
from sparkcurves.operators.observations import to_singleton_cells, to_cells
from sparkcurves.operators.resampling import with_folds
from sparkcurves.operators.scoring import (
    average_folds,
    clip,
    fold_errors,
    impute,
    mark_best,
    mean_squared_error,
)
from tests.support import brute_force as brute
from tests.support.frames import assert_rows_equal, collect_to_pandas

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def claims(spark):
    return spark.createDataFrame(
        [(v,) for v in (None, NAN, -INF, 20.0, 99.0)], "fitted double"
    )


def test_only_missing_predictions_are_imputed(tiny_curve, claims):
    expected = [(22.75, True), (22.75, True), (-INF, False), (20, False), (99, False)]
    assert impute(claims, tiny_curve).collect() == expected


def test_clip_returns_null_for_missing_predictions(tiny_curve, claims):
    clipped = [row.clipped for row in clip(claims, tiny_curve).collect()]
    assert clipped == [None, None, pytest.approx(6.8), 20, pytest.approx(43.2)]


def test_clip_applies_no_bounds_without_training_rows(tiny_curve, claims):
    clipped = [row.clipped for row in clip(claims, tiny_curve.limit(0)).collect()]
    assert clipped == [None, None, -INF, 20, 99]


def test_folds_are_weighted_equally_regardless_of_size(spark):
    rows = [(0, 1.0, 0.0), (0, -1.0, 0.0), (1, 2.0, 0.0), (2, 5.0, None)]
    cells = to_singleton_cells(
        spark.createDataFrame(rows, "fold int, y double, fitted double")
    )
    errors = mean_squared_error(cells, ["fold"])
    assert sorted(errors.collect()) == [(0, 2, 1), (1, 1, 4), (2, 0, None)]
    assert average_folds(errors, [], folds=3, skip_unscored=True).first().cv_mse == 2.5
    assert average_folds(errors, [], folds=3).first().cv_mse is None


def test_mark_best_ignores_missing_scores_and_breaks_ties_by_order(spark):
    rows = [("a", 1, None), ("a", 2, NAN), ("a", 4, 3.0), ("a", 3, 3.0), ("b", 1, None)]
    scores = spark.createDataFrame(rows, "study string, k int, mse double")
    best_df = mark_best(scores, "mse", ["k"], by=["study"]).where("is_best")
    assert best_df.select("study", "k").collect() == [("a", 3)]


def test_cross_validation_supports_custom_models(tiny_curve):
    def predict_mean(train_df, points, keys):
        means = train_df.groupBy(*keys).agg(F.expr("sum(n * y) / sum(n) AS fitted"))
        return attach(points, means, keys)

    errors = fold_errors(to_cells(with_folds(tiny_curve), ["fold"]), predict_mean)
    expected = brute.cv_error(
        brute.spline(degree=0), brute.folds(collect_to_pandas(tiny_curve))
    )
    assert average_folds(errors, []).first().cv_mse == pytest.approx(expected)


@pytest.mark.parametrize("summarize", [box_figures, verdict])
def test_box_plot_statistics_match_known_values(spark, summarize):
    scores = pd.DataFrame({"basis_mse": [14.0, 16, 17, 18, 19, 20, 21, 23, 24, 40]})
    null_scores = {
        name: F.lit(None).cast("double") for name in ("local_mse", "polynomial_mse")
    }
    expected = {
        "n_reps": 10,
        "q1": 17.25,
        "median_mse": 19.5,
        "q3": 22.5,
        "whisker_lo": 14,
        "whisker_hi": 24,
        "n_outliers": 1,
    }
    repetitions = spark.createDataFrame(scores.reset_index(names="rep"))
    stats = summarize(repetitions.withColumns(null_scores))
    assert_rows_equal(stats.where("family = 'basis'").select(*expected), [expected])
