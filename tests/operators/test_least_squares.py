import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from sparkcurves.functions.basis import uniform_knots, truncated_powers
from sparkcurves.operators.curves import Curves
from sparkcurves.operators.least_squares import fit_spline
from sparkcurves.operators.quadratic import fit_quadratics
from tests.support import brute_force as brute
from tests.support.frames import assert_rows_equal, collect_to_pandas, to_spark


@pytest.mark.parametrize(
    ("knots", "degree", "expected"),
    [
        (0, 1, [29.968317, 23.781188, 10.032013]),
        (0, 2, [32.022091, 20.201937, 12.389093]),
        (2, 3, [32.326848, 19.158415, 11.768286]),
    ],
)
def test_spline_predicts_known_values(tiny_curve, points, knots, degree, expected):
    predicted = fit_spline(tiny_curve, knots, degree).predict(points(65, 110, 210))
    assert_rows_equal(predicted, {"x": [65, 110, 210], "fitted": expected}, atol=1e-6)


def test_spline_extrapolates_from_boundary_segments(tiny_curve):
    extrapolated = fit_spline(tiny_curve, knots=2).at(F.lit([40.0, 260.0]))
    assert_rows_equal(
        extrapolated, {"x": [40, 260], "fitted": [41.680565, 22.183266]}, atol=1e-6
    )


def test_prediction_is_null_for_non_finite_x(tiny_curve, points):
    predicted = fit_spline(tiny_curve, knots=2).predict(points(np.nan, np.inf, -np.inf))
    assert [row.fitted for row in predicted.collect()] == [None] * 3


def test_truncated_powers_are_nonzero_only_above_their_knots(spark):
    design = spark.sql("SELECT 120 AS x, 50D AS lo, 230D AS hi, 2 AS k")
    knots = uniform_knots("lo", "hi", "k")
    assert design.select(knots).first()[0] == [110, 170]
    features = design.select(*truncated_powers("x", [knots[0], knots[1]])).first()
    assert features == (1, 120, 14_400, 1_728_000, 1000, 0)


@pytest.mark.parametrize("degree", [0, 1, 3, 6])
def test_spline_reproduces_polynomial_of_same_degree(spark, degree):
    x = np.linspace(-3, 8, 200)
    pdf = pd.DataFrame({"x": x, "y": np.polyval(np.arange(1.0, degree + 2), x)})
    spline = fit_spline(to_spark(spark, pdf), knots=3, degree=degree)
    assert spline.table.first().train_mse == 0
    assert_rows_equal(
        spline.predict(to_spark(spark, pdf)), pdf.assign(fitted=pdf.y), atol=1e-7
    )


@pytest.mark.parametrize(("shift", "scale"), [(1.7e9, 1.0), (0.0, 1e-9), (-5e3, 1e9)])
def test_train_mse_is_invariant_to_shifting_and_scaling_x(tiny_curve, shift, scale):
    transformed_df = tiny_curve.withColumn("x", (F.col("x") + shift) * scale)
    assert fit_spline(transformed_df, knots=2).table.first().train_mse == pytest.approx(
        0.602671, abs=1e-6
    )
    quadratic = fit_quadratics(transformed_df, origin=shift * scale).first()
    assert quadratic.train_mse == pytest.approx(1.351022, abs=1e-6)


def test_grouped_fits_match_separate_fits(spark, at_scale, tmp_path):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"group": ["hot"] * 900 + [None] * 60 + ["thin"] * 5})
    pdf["x"] = rng.uniform(0, 10, len(pdf)) + 50 * pdf.group.isna()
    pdf["y"] = np.sin(pdf.x) + rng.normal(0, 0.2, len(pdf))
    expected = [
        group_pdf.assign(
            fitted=brute.spline(brute.even_knots(group_pdf.x, 3))(group_pdf)(
                group_pdf.x
            )
        )
        for _, group_pdf in brute.groups(pdf, "group")
    ]
    observations = to_spark(spark, pdf)
    fit_spline(observations, knots=3, by=["group"]).save(str(tmp_path))
    loaded = Curves.load(spark, str(tmp_path), by=["group"])
    assert_rows_equal(loaded.predict(observations), pd.concat(expected), "x")


def test_quadratic_matches_mllib(tiny_curve):
    squared = tiny_curve.withColumn("x2", F.col("x") ** 2)
    features = VectorAssembler(inputCols=["x", "x2"], outputCol="features").transform(
        squared
    )
    expected = LinearRegression(labelCol="y", solver="normal").fit(features)
    fit = fit_quadratics(tiny_curve).first()
    assert [fit.c0, fit.c1, fit.c2] == pytest.approx(
        [expected.intercept, *expected.coefficients]
    )


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_polynomial_fit_requires_more_distinct_values_than_degree(spark, distinct):
    x = np.r_[np.resize([0.1, 0.7][:distinct], 5000), [0.3] * (distinct == 3)]
    df = to_spark(spark, pd.DataFrame({"x": x, "y": np.cos(np.arange(len(x)))}))
    closed_form = collect_to_pandas(
        fit_quadratics(df, degrees=(1, 2)).select("degree", "train_mse")
    )
    for degree, mse in closed_form.itertuples(index=False):
        assert np.isfinite(mse) == (distinct > degree)
        assert (fit_spline(df, 0, degree).table.first().train_mse is None) == np.isnan(
            mse
        )


def test_overflow_in_one_group_does_not_affect_others(tiny_curve):
    valid_df = tiny_curve.withColumn("group", F.lit("sane"))
    overflow_df = valid_df.withColumns(
        {"group": F.lit("wild"), "x": (F.col("x") - 140) * 1.5e306}
    )
    fits = fit_spline(
        valid_df.union(overflow_df), knots=0, degree=2, by=["group"]
    ).table
    mse_by_group = dict(fits.select("group", "train_mse").collect())
    assert mse_by_group == {"sane": pytest.approx(1.351022), "wild": None}


def make_repeated_values(spark, values: list[float], n_rows: int):
    x = F.get(F.lit(values), (F.col("id") % len(values)).cast("int"))
    return (
        spark.range(n_rows)
        .withColumn("x", x)
        .withColumn("y", F.expr("3000 / x + id DIV 8 % 2"))
    )


def test_row_count_does_not_affect_ill_conditioned_fit_or_singularity_check(spark):
    ill_conditioned_x = [50.0, 50.001, 90.0, 120.0, 170.0, 220.0, 270.0, 300.0]
    small_fit, large_fit = (
        fit_spline(
            make_repeated_values(spark, ill_conditioned_x, n_rows), knots=4
        ).table.first()
        for n_rows in (800, 4_000_000)
    )
    np.testing.assert_allclose(
        large_fit.coefficients, small_fit.coefficients, rtol=1e-4
    )
    assert large_fit.train_mse == pytest.approx(0.25)
    singular_df = make_repeated_values(
        spark, [50.0, 50.0, *ill_conditioned_x[2:]], 4_000_000
    )
    assert fit_spline(singular_df, knots=4).table.first().coefficients is None
