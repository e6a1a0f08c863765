import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkcurves.functions.kernel import (
    KERNELS,
    GAUSSIAN_CUTOFF,
    Kernel,
    gaussian_series,
)
from sparkcurves.operators.functional import (
    deduplicate_samples,
    compute_pooled_mean,
    smooth_on_grid,
)
from tests.support import brute_force as brute
from tests.support.frames import assert_rows_equal, collect_to_pandas, to_spark
from tests.support.sessions import get_physical_plan, setting

COSINE = Kernel("cosine", F.cos, reach=1.5)


@pytest.fixture(scope="module")
def two_units(spark):
    samples = {"unit": [1, 1, 1, 2, 2], "x": [0.0, 1, 2, 0, 2], "y": [1.0, 3, 2, 4, 8]}
    return to_spark(spark, pd.DataFrame(samples).assign(id=range(5)))


@pytest.fixture(scope="module")
def uneven_units() -> pd.DataFrame:
    """One small unit and two large units with samples at the edge of the kernel support."""
    rng = np.random.default_rng(9)
    x = np.r_[np.round(rng.uniform(0, 20, 1424), 2), 26.7, 33.4, 60, 60, 90]
    noisy = pd.DataFrame({"unit": 1, "x": x, "y": rng.normal(30 + 5 * np.sin(x), 2)})
    units = [noisy, noisy.assign(unit=2, y=1e6 + 0.1), noisy[::50].assign(unit=3)]
    return pd.concat(units, ignore_index=True).reset_index(names="id")[
        ["unit", "id", "x", "y"]
    ]


@pytest.fixture(scope="module")
def awkward_units() -> pd.DataFrame:
    """Edge-case units: dense, sparse, wide-ranging, far from 0, and whole bandwidths from grid points."""
    rng = np.random.default_rng(12)
    times_by_unit = {
        "crowded": np.r_[rng.uniform(3, 9, 1500).round(3), [4.0] * 300, 15.7, 29],
        "tenths": np.arange(-30, 330, 3) / 10,
        "edges": [0.0, 2.0, 2.0, 7.999999, 7.9999995, 20.0000001, 26.3, 28.3],
        "long": rng.uniform(-700, 700, 1200),
        "late": 1.7e9 + rng.uniform(0, 40, 150),
        "wild": [-1e300, 1e18, 1e300, 5.5],
        None: [11.25],
    }
    units = [pd.DataFrame({"unit": unit, "x": x}) for unit, x in times_by_unit.items()]
    samples = pd.concat(units, ignore_index=True).reset_index(names="id")[
        ["unit", "id", "x"]
    ]
    return samples.assign(y=rng.normal(30, 10, len(samples)))


def expected_smoothed_values(
    samples: pd.DataFrame, grid, h: float, kernel_name: str = "gaussian"
) -> np.ndarray:
    return brute.weighted_means(
        brute.kernel(samples.x, grid, h, kernel_name), samples.y
    )


def redelivered(spark, samples: pd.DataFrame):
    return to_spark(spark, pd.concat([samples, samples[::3]]))


def test_smooths_each_unit_independently(two_units):
    samples = deduplicate_samples(
        two_units.union(two_units.limit(1)), gather_by=["unit"]
    )
    expected = {
        "unit": [1, 1, 1, 2, 2, 2],
        "t0": [0, 1, 2] * 2,
        "smooth": [1.774110, 2.177794, 2.270512, 4.476812, 6.0, 7.523188],
    }
    curves = smooth_on_grid(samples, ["unit"], range(3), bandwidth=1)
    assert_rows_equal(curves.select(*expected), expected, atol=1e-6)


@pytest.fixture(scope="module")
def crowded_deliveries(spark):
    """Skewed samples with a hot unit, a hot sample, duplicate rows, and some null units and IDs."""
    df = spark.range(12_000).selectExpr(
        "IF(id % 11 = 0, NULL, id) AS id",
        "id % 97 / 10 AS x",
        "double(id % 13) AS y",
        "IF(id < 7000, 0, nullif(id % 50, 7)) AS unit",
        "IF(id < 7000, 0, id % 2) AS cohort",
    )
    hot_sample = spark.range(6000).selectExpr("9001L", "3D", "99D", "1L", "1L")
    return df.union(df.where("y < 3")).union(hot_sample)


@pytest.mark.parametrize(
    ("by", "name"),
    [("unit", "gaussian"), ("unit", "epanechnikov"), ("cohort", "gaussian")],
)
def test_partitioned_deduplication_gives_same_curves_as_distinct(
    crowded_deliveries, by, name
):
    deduplicated = deduplicate_samples(crowded_deliveries, gather_by=["unit"])
    actual, expected = (
        smooth_on_grid(samples, [by], range(0, 30, 3), 2, KERNELS[name])
        for samples in (deduplicated, crowded_deliveries.distinct())
    )
    assert_rows_equal(actual, collect_to_pandas(expected), [by, "t0"])


def test_partitioned_deduplication_of_empty_input_gives_no_curves(two_units):
    samples = deduplicate_samples(two_units.where("x < 0"), gather_by=["unit"])
    assert smooth_on_grid(samples, ["unit"], range(3), bandwidth=1).count() == 0


def test_pooled_mean_weights_samples_not_units(two_units):
    expected = {"t0": [0, 1, 2], "smooth": [2.840589, 3.531094, 4.343203]}
    pooled = smooth_on_grid(two_units, [], range(3), bandwidth=1)
    assert_rows_equal(pooled.select(*expected), expected, atol=1e-6)


@pytest.mark.parametrize("kernel", [*KERNELS.values(), gaussian_series(1e-13), COSINE])
def test_grid_smoothing_matches_brute_force_for_every_kernel(
    spark, awkward_units, kernel
):
    def compute_actual_and_expected(grid: range, h: float):
        expected = pd.concat(
            pd.DataFrame(
                {"unit": unit, "t0": grid, "n_samples": len(unit_samples)}
            ).assign(
                n_support=np.count_nonzero(
                    brute.kernel(unit_samples.x, grid, h, kernel.name), axis=1
                ),
                smooth=expected_smoothed_values(unit_samples, grid, h, kernel.name),
            )
            for unit, unit_samples in brute.groups(awkward_units, "unit")
        )
        actual = smooth_on_grid(
            to_spark(spark, awkward_units), ["unit"], grid, h, kernel
        )
        return actual.select(*expected), expected

    assert_rows_equal(*compute_actual_and_expected(range(31), 2), rtol=1e-12, atol=0)
    assert_rows_equal(
        *compute_actual_and_expected(range(-8, 40, 7), 0.3), rtol=1e-12, atol=0
    )


@pytest.mark.parametrize("radius", [0.01, 0.2, 0.5])
@pytest.mark.parametrize("tolerance", [1e-2, 1e-6, 1e-10])
def test_series_order_is_determined_by_tolerance(radius, tolerance):
    series = gaussian_series(tolerance).expansion
    distance, offset = np.meshgrid(
        np.linspace(0, GAUSSIAN_CUTOFF + radius), np.linspace(-radius, radius)
    )

    def max_relative_error(n_terms: int) -> float:
        weights = series.weighted(distance, series.features(offset, n_terms))
        return np.abs(weights / np.exp(-((distance + offset) ** 2) / 2) - 1).max()

    n_terms = series.n_terms(radius)
    assert (
        max_relative_error(n_terms)
        <= tolerance
        < max_relative_error(max(n_terms - 2, 1))
    )


@pytest.mark.parametrize(
    ("kernel", "bandwidth", "rule_factor"),
    [
        (KERNELS["epanechnikov"], None, 2.2138),
        (KERNELS["uniform"], 0.5, None),
        (COSINE, None, 1),
    ],
)
def test_pooled_mean_supports_any_kernel(
    spark, uneven_units, kernel, bandwidth, rule_factor
):
    samples = uneven_units[uneven_units.unit != 2]
    result = compute_pooled_mean(to_spark(spark, samples), 50, kernel, bandwidth)
    assert "Arrow" not in get_physical_plan(result)
    curve = collect_to_pandas(result).sort_values("grid_no")
    x = np.linspace(samples.x.min(), 90, 50)
    h = curve.h.iloc[0]
    assert h == pytest.approx(
        bandwidth or rule_factor * brute.silverman_bandwidth(samples.x), rel=1e-4
    )
    assert_rows_equal(
        curve[["x", "smooth"]],
        {"x": x, "smooth": expected_smoothed_values(samples, x, h, kernel.name)},
    )


def test_pooled_mean_handles_single_time_point_and_empty_input(two_units):
    single_time_df = two_units.where("x = 0")
    assert (
        collect_to_pandas(
            compute_pooled_mean(single_time_df, 3, bandwidth=1)
        ).smooth.tolist()
        == [2.5] * 3
    )
    for samples in (single_time_df, two_units.limit(0)):
        assert (
            collect_to_pandas(compute_pooled_mean(samples, 3)).smooth.isna().tolist()
            == [True] * 3
        )
