"""Tests of physical plans, shuffle counts and job counts, which determine performance at scale."""

import re
from functools import partial

import pytest

from sparkcurves.cli import available_jobs
from sparkcurves.operators import functional, observations
from sparkcurves.operators.resampling import with_split_and_folds
from sparkcurves.operators.study import StudySettings, Study
from sparkcurves.plans.studies import run_study
from sparkcurves.sources.tables import car_observations
from tests.support.sessions import get_physical_plan, setting


def count_jobs(spark, tag: str, action) -> int:
    spark.sparkContext.addJobTag(tag)
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(tag)
    return len(spark.sparkContext._jsc.sc().statusTracker().getJobIdsForTag(tag))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        plan = get_physical_plan(car_observations(spark, data_dir))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert (
        "LessThanOrEqual(horsepower" in pushed_filters
        and "IsNotNull(mpg)" in pushed_filters
    )
    assert "ReadSchema: struct<car_id:bigint,mpg:double,horsepower:double>" in plan


def test_split_and_fold_assignment_does_not_shuffle(spark, data_dir):
    plan = get_physical_plan(with_split_and_folds(car_observations(spark, data_dir)))
    assert not re.search("Exchange|Sort|Window|Join", plan)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("truncated_power_basis", 0),
        ("residual_outliers", 0),
        ("additive_spline_model", 0),
        ("out_of_fold_predictions", 0),
        ("approx_local_regression", 0),
        ("regression_spline_predict", 1),
        ("local_polynomial_regression", 1),
        ("predict_by_maker", 1),
        ("quadratic_by_maker", 1),
        ("select_best", 1),
    ],
)
def test_final_plan_runs_in_jvm_with_expected_shuffle_count(
    spark, data_dir, job, shuffles
):
    plan = get_physical_plan(available_jobs()[job](spark, data_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"\bExchange\b", plan)) == shuffles


def get_shuffle_keys(df) -> list[str]:
    """Execute ``df`` and return the partition keys of each shuffle, excluding reused exchanges."""
    df.collect()
    plan = get_physical_plan(df).split("== Initial Plan ==")[0]
    return re.findall(r"- Exchange hashpartitioning\((.*)", plan)


def test_skewed_unit_adds_no_shuffle_for_other_units(spark):
    skewed_df = spark.range(12_000).selectExpr(
        "id",
        "id % 97 / 10 AS x",
        "double(id % 13) AS y",
        "IF(id < 9000, 0, id % 50) AS unit",
    )
    samples = functional.deduplicate_samples(skewed_df, ["unit"])
    shuffle_keys = get_shuffle_keys(
        functional.curves_and_mean(samples, ["unit"], range(10), 2, 1)
    )
    # Regular and skewed units take one shuffle each to group their samples. The skewed unit takes
    # two more, to merge its partial sums and to fill its grid.
    assert len([keys for keys in shuffle_keys if keys.startswith("_key_unit")]) == 4


def test_gather_groups_scales_partitions_with_sample_count(spark, monkeypatch):
    monkeypatch.setattr(functional, "MAX_GATHERED_SAMPLES", 100)
    samples = spark.range(20_000).selectExpr("id", "id % 1000 AS unit")
    assert functional.gather_groups(samples, ["unit"]).rdd.getNumPartitions() >= 200


def test_job_count_does_not_grow_with_repetitions_folds_or_candidates(spark, data_dir):
    cars = car_observations(spark, data_dir)

    def make_tuning_action(reps: int, folds: int, knots: int):
        settings = StudySettings(folds=folds, knot_counts=range(1, knots + 1))
        return lambda: Study(cars, range(reps), settings).knot_scores().collect()

    baseline = count_jobs(spark, "small", make_tuning_action(reps=2, folds=2, knots=2))
    assert (
        0
        < count_jobs(spark, "large", make_tuning_action(reps=8, folds=12, knots=9))
        <= baseline
    )


def test_continuous_predictor_is_not_materialized_per_fold(
    spark, data_dir, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        observations, "materialize", lambda df: materialized.append(df) or df
    )
    study = Study(car_observations(spark, data_dir, "weight"), range(3))
    observations.training_cells(study.cells, ["rep"], range(10))
    [training_df] = materialized
    assert training_df.count() <= 3 * study.cells.select("x").distinct().count()


def test_study_avoids_slow_operators_and_stays_within_job_budget(
    spark, data_dir, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    n_jobs = count_jobs(
        spark, "study", lambda: available_jobs()["model_study"](spark, data_dir)
    )
    assert len(plans) > 10 and not re.search(
        "BatchEvalPython|Cartesian|NestedLoop", "".join(plans)
    )
    assert n_jobs <= 100


def test_continuous_predictor_study_stays_within_job_budget(spark):
    samples = spark.range(2500).selectExpr(
        "id", "30 * sin(id) AS t", "t + 3 * cos(id * id) AS y"
    )
    samples.createOrReplaceTempView("continuous_samples")
    options = {"row_id": "id", "repetitions": 2, "local_method": "approximate"}
    study = partial(run_study, spark, "continuous_samples", "t", "y", **options)
    assert count_jobs(spark, "continuous", study) <= 185
