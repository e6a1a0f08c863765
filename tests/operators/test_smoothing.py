import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkcurves.operators import long_splines, smoothing
from sparkcurves.operators.adaptive import fit_adaptive_splines
from sparkcurves.operators.curves import Curves
from sparkcurves.operators.observations import to_cells
from sparkcurves.operators.smoothing import (
    fit_budgeted_splines,
    fit_penalized_splines,
    fit_splines_with_df,
)
from tests.support import brute_force as brute
from tests.support.frames import assert_rows_equal, collect_to_pandas, to_spark
from tests.support.sessions import get_physical_plan


@pytest.fixture
def small_blocks(monkeypatch, at_scale):
    """Force even short curves to be split across tasks, with two levels of block merging."""
    monkeypatch.setattr(smoothing, "MAX_WHOLE_POINTS", 12)
    monkeypatch.setattr(long_splines, "BLOCK_POINTS", 12)
    monkeypatch.setattr(long_splines, "BUNDLE_LINKS", 3)


@pytest.fixture(scope="module")
def waves() -> pd.DataFrame:
    """Noisy sine waves with group sizes around the block boundaries; one is nearly flat."""
    rng = np.random.default_rng(5)

    def make_wave(group, size, amplitude=8.0):
        x = np.repeat(np.cumsum(rng.uniform(0.5, 2, size)), rng.integers(1, 4, size))
        y = amplitude * (np.sin(x / 3) + rng.normal(0, 0.25, len(x)))
        return pd.DataFrame({"group": group, "x": x, "y": y})

    groups = [make_wave(f"size {size}", size) for size in (9, 13, 25, 26, 27, 28, 29)]
    rows = pd.concat(
        [*groups, make_wave(None, 75), make_wave("flat", 30, 0.1)], ignore_index=True
    )
    return rows.assign(id=rng.permutation(len(rows)))


def make_query_points(group_rows: pd.DataFrame) -> pd.DataFrame:
    x = np.r_[
        group_rows.x.unique(),
        np.linspace(group_rows.x.min() - 1.1, group_rows.x.max() + 1.1, 40),
    ]
    return pd.DataFrame({"group": group_rows.group.iloc[0], "x": x})


def assert_curves_match(spark, curves: Curves, rows: pd.DataFrame, learner) -> None:
    expected = pd.concat(
        make_query_points(group_rows).assign(
            fitted=learner(group_rows)(make_query_points(group_rows).x)
        )
        for _, group_rows in brute.groups(rows, "group")
    )
    predicted = curves.predict(to_spark(spark, expected[["group", "x"]]))
    assert_rows_equal(predicted, expected, rtol=1e-5, atol=1e-5)


def test_uses_cubic_polynomial_when_it_meets_rss_budget(tiny_curve, points):
    spline = fit_budgeted_splines(to_cells(tiny_curve))
    expected = {"x": [65, 110, 210], "fitted": [32.482682, 20.292420, 12.668407]}
    assert spline.table.first().penalty is None
    assert_rows_equal(spline.predict(points(65, 110, 210)), expected, atol=1e-6)


def test_linear_data_is_fitted_exactly_for_any_penalty(tiny_curve, points):
    cells = to_cells(tiny_curve.withColumn("y", F.col("x") * -0.5 + 3))
    expected = {"x": [0, 77, 400], "fitted": [3, -35.5, -197]}
    for penalty in (1e-3, 1e12):
        assert_rows_equal(
            fit_penalized_splines(cells, penalty).predict(points(0, 77, 400)), expected
        )


def test_blockwise_budgeted_splines_match_dense_solution(spark, small_blocks, waves):
    splines = fit_budgeted_splines(
        to_cells(to_spark(spark, waves), ["group"]), ["group"]
    )
    assert splines.segmented
    assert_curves_match(spark, splines, waves, brute.budgeted_spline)


def test_blockwise_penalized_splines_round_trip_through_storage(
    spark, small_blocks, waves, tmp_path
):
    cells = to_cells(to_spark(spark, waves), ["group"])
    fit_penalized_splines(cells, 5.0, ["group"]).save(str(tmp_path))
    loaded = Curves.load(spark, str(tmp_path), ["group"])
    assert loaded.segmented
    assert_curves_match(
        spark, loaded, waves, lambda rows: brute.NaturalSpline(rows).curve(5.0)
    )
    assert loaded.on_grid(size=5).count() == 5 * waves.group.nunique(dropna=False)


def test_blockwise_fit_matches_target_degrees_of_freedom(spark, small_blocks, waves):
    rows = waves[waves.group.isna()]
    penalties = collect_to_pandas(
        fit_splines_with_df(to_cells(to_spark(spark, rows)), 11).table
    ).penalty
    assert len(penalties) > 1 and penalties.nunique() == 1
    assert brute.NaturalSpline(rows).df(penalties[0]) == pytest.approx(11)


def test_long_spline_rss_equals_budget(spark):
    rng = np.random.default_rng(6)
    x = np.unique(np.round(rng.lognormal(8, 0.3, 20_000), 2))
    y = 10 * np.sin(x / 200) + rng.normal(0, 1.05, len(x))
    df = to_spark(spark, pd.DataFrame({"id": range(len(x)), "x": x, "y": y}))
    predictions = collect_to_pandas(fit_budgeted_splines(to_cells(df)).predict(df))
    assert ((predictions.y - predictions.fitted) ** 2).sum() == pytest.approx(
        len(x), rel=1e-6
    )


def test_adaptive_knots_concentrate_in_high_curvature_regions(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(0, 100, 20_000)
    y_true = 10 * np.exp(-(((x - 30) / 2) ** 2))
    rows = pd.DataFrame(
        {"id": range(len(x)), "x": x, "y": y_true + rng.normal(0, 1, len(x))}
    )
    spline = fit_adaptive_splines(to_cells(to_spark(spark, rows)))
    knots = np.array(spline.table.first().knots)
    assert len(knots) < 30 and np.mean(np.abs(knots - 30) < 10) > 0.5
    predictions = collect_to_pandas(
        spline.predict(to_spark(spark, rows.assign(truth=y_true)))
    )
    assert ((predictions.truth - predictions.fitted) ** 2).mean() < 0.03


def test_oscillating_curve_gets_enough_knots_to_meet_rss_budget(spark):
    wave_expr = "30 + 10 * sin(2 * pi() * x / 25) AS y"
    df = spark.range(20_000).selectExpr("id", "double(id) AS x", wave_expr)
    df = df.withColumn("per_point", F.expr("explode(array(1D, NULL))"))
    splines = fit_adaptive_splines(
        to_cells(df, ["per_point"]), ["per_point"], F.col("per_point")
    )
    errors = (
        splines.predict(df).groupBy("per_point").agg(F.expr("sum(pow(y - fitted, 2))"))
    )
    fit_stats = {
        row.per_point: row for row in splines.table.where("segment = 0").collect()
    }
    for per_point, rss in errors.collect():
        assert (
            rss == pytest.approx(fit_stats[per_point].rss)
            and rss <= fit_stats[per_point].budget
        )
    assert fit_stats[1].budget == 20_000 and 1600 < fit_stats[1].n_knots < 4000
    assert fit_stats[None].budget < 0.05 * 20_000


@pytest.mark.parametrize("size", [4, 5, 700])
def test_zero_budget_produces_interpolating_spline(spark, size):
    rng = np.random.default_rng(8)
    rows = pd.DataFrame(
        {"id": range(size), "x": range(size), "y": rng.normal(size=size)}
    )
    rows = to_spark(spark, rows.astype({"x": float}))
    predictions = collect_to_pandas(
        fit_adaptive_splines(to_cells(rows), budget_per_point=0).predict(rows)
    )
    np.testing.assert_allclose(predictions.fitted, predictions.y, atol=1e-8)


def test_distributed_penalty_search_converges_without_shuffling_blocks(
    spark, waves, monkeypatch
):
    monkeypatch.setattr(smoothing, "MAX_WHOLE_POINTS", 12)
    monkeypatch.setattr(long_splines, "BLOCK_POINTS", 12)
    iterations = []
    try_penalties = long_splines._try_penalties

    def spy_try_penalties(*args):
        iterations.append(try_penalties(*args))
        return iterations[-1]

    monkeypatch.setattr(long_splines, "_try_penalties", spy_try_penalties)
    fit_budgeted_splines(to_cells(to_spark(spark, waves), ["group"]), ["group"])
    assert len(iterations) <= 8 and iterations[-1].count() < iterations[0].count()
    plan = get_physical_plan(iterations[-1].select("*"))
    assert (
        plan.count("Exchange hash") == 1
        and "points" not in plan.partition("Exchange hash")[0]
    )
