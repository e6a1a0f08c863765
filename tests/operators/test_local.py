import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkcurves.operators import stretches
from sparkcurves.operators.fold_cells import build_fold_cells
from sparkcurves.operators.local import (
    LOCAL_METHODS,
    LocalModel,
    bandwidths,
    with_local_fits,
)
from sparkcurves.operators.observations import to_cells
from sparkcurves.operators.tuning import select_local_setting
from sparkcurves.workspace import materialize
from tests.support import brute_force as brute
from tests.support.frames import assert_rows_equal, collect_to_pandas, to_spark


@pytest.fixture(scope="module")
def rugged() -> pd.DataFrame:
    """A continuous predictor with a sharp boundary, a point mass, a tight cluster, a gap and outliers."""
    rng = np.random.default_rng(8)
    dense = rng.uniform(0, 20, 3000)
    cluster = rng.normal(31, 0.05, 200)
    x = np.r_[dense, [7.25] * 1600, cluster, 26.5, 45, 45.5, 47, 70]
    return pd.DataFrame(
        {"id": range(len(x)), "x": x, "y": 30 + rng.normal(5 * np.sin(x), 2)}
    )


def test_bandwidth_uses_population_stddev_of_all_observations(tiny_curve):
    assert bandwidths(to_cells(tiny_curve)).first().h == pytest.approx(36.228914)
    shifted_df = tiny_curve.withColumn("x", F.col("x") + 1e9)
    assert bandwidths(to_cells(shifted_df)).first().h == pytest.approx(36.228914)


@pytest.mark.parametrize(
    ("degree", "expected"),
    [(1, [32.298176, 21.358541, 12.766944]), (2, [32.171407, 19.475928, 12.443836])],
)
def test_saved_model_predicts_known_values(
    spark, tiny_curve, points, tmp_path, degree, expected
):
    LocalModel.fit(to_cells(tiny_curve), degree).save(str(tmp_path))
    predicted = LocalModel.load(spark, str(tmp_path)).predict(points(65, 110, 210))
    assert_rows_equal(predicted, {"x": [65, 110, 210], "fitted": expected}, atol=1e-6)


def test_local_fit_requires_more_neighbours_than_degree(tiny_curve, points):
    fits = with_local_fits(
        points(430, 460, 500), to_cells(tiny_curve), degree=2, count_support=True
    )
    expected = {
        "x": [430, 460, 500],
        "n_support": [2, 1, 0],
        "fit1": [13 + 200 / 30, None, None],
        "fit2": [None] * 3,
    }
    assert_rows_equal(fits.select(*expected), expected)


def test_constant_predictor_returns_null_fits_without_raising(tiny_curve, points):
    cells = to_cells(tiny_curve.withColumn("x", F.lit(0.1)))
    fits = with_local_fits(points(0.1, 5), cells, count_support=True)
    assert fits.select("n_support", "fit0", "fit1").collect() == [(0, None, None)] * 2


def test_rejects_unsupported_degree(tiny_curve):
    with pytest.raises(ValueError, match="0, 1 or 2"):
        with_local_fits(tiny_curve, to_cells(tiny_curve), degree=3)


@pytest.mark.parametrize(
    ("method", "routes", "tolerance"),
    [
        ("exact", "spark", 1e-9),
        ("approximate", "spark", 1e-5),
        ("approximate", "at_scale", 1e-5),
    ],
)
def test_fits_match_brute_force_on_high_cardinality_predictor(
    spark, request, rugged, method, routes, tolerance
):
    request.getfixturevalue(routes)
    pdf = pd.concat([rugged.assign(group=None), rugged[::40].assign(group="sparse")])
    x = np.r_[np.linspace(-8, 80, 900), 7.25, 7.25]
    expected = pd.concat(
        pd.DataFrame({"group": group, "x": x}).assign(
            n_support=np.count_nonzero(brute.kernel(group_pdf.x, x, 1.0), axis=1),
            **{
                f"fit{degree}": brute.local(degree, h=1.0)(group_pdf)(x)
                for degree in range(3)
            },
        )
        for group, group_pdf in brute.groups(pdf, "group")
    )
    cells = materialize(to_cells(to_spark(spark, pdf), ["group"]))
    query_points = to_spark(spark, expected[["group", "x"]])
    fits = with_local_fits(
        query_points, cells, ["group"], 2, F.lit(1.0), count_support=True, method=method
    )
    assert_rows_equal(fits.select(*expected), expected, rtol=tolerance)


@pytest.mark.parametrize("method", LOCAL_METHODS)
def test_large_group_does_not_affect_fit_of_another_group(spark, rugged, method):
    small = rugged[:300].assign(group="small")
    large = rugged.assign(group="large")
    query_points = to_spark(
        spark, pd.DataFrame({"group": "small", "x": np.linspace(0, 20, 50)})
    )

    def fit_curve(pdf: pd.DataFrame) -> pd.DataFrame:
        cells = materialize(to_cells(to_spark(spark, pdf), ["group"]))
        return collect_to_pandas(
            with_local_fits(query_points, cells, ["group"], method=method).select(
                "x", "fit1"
            )
        )

    tolerance = 1e-13 if method == "exact" else 1e-9
    assert_rows_equal(
        fit_curve(pd.concat([small, large])), fit_curve(small), rtol=tolerance, atol=0
    )


def test_rejects_unknown_method(tiny_curve):
    with pytest.raises(ValueError, match="exact, approximate"):
        with_local_fits(tiny_curve, to_cells(tiny_curve), method="binned")


@pytest.mark.parametrize("method", LOCAL_METHODS)
def test_fit_stays_precise_when_outlier_inflates_bandwidth(spark, rugged, method):
    pdf = rugged.assign(x=rugged.x.replace(70, 1e9))
    x = np.linspace(0, 47, 50)
    cells = materialize(to_cells(to_spark(spark, pdf)))
    fits = with_local_fits(
        to_spark(spark, pd.DataFrame({"x": x})), cells, degree=2, method=method
    )
    assert_rows_equal(
        fits.select("x", "fit2"), {"x": x, "fit2": brute.local(2)(pdf)(x)}
    )


def test_dense_bin_compression_bounds_row_count_and_preserves_mass(spark):
    def make_sources(size: int):
        cells = spark.range(size).selectExpr(
            f"id * 20D / {size} AS x", "1 AS n", "x AS y"
        )
        return stretches.to_sources(cells.withColumn("h", F.lit(1.0)), [])

    small, large = (
        collect_to_pandas(stretches.compress_dense_bins(make_sources(size), []))
        for size in (2_000, 200_000)
    )
    assert len(small) == len(large) == 11 * (stretches.NUM_NODES + 1)
    assert large.mass.sum() == pytest.approx(200_000)


def test_approximate_cross_validation_score_is_close_to_exact(spark):
    rng = np.random.default_rng(10)
    x = rng.lognormal(8, 0.25, 6000)
    pdf = pd.DataFrame({"id": range(len(x)), "x": x, "y": rng.normal(7e4 / x, 3)})
    exact_mse = brute.fold_errors(brute.local(1), brute.folds(pdf)).mean()
    scores = select_local_setting(
        build_fold_cells(to_spark(spark, pdf)), [1], method="approximate"
    )
    assert scores.first().cv_mse == pytest.approx(exact_mse, rel=1e-6)
