import logging
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from sparkcurves.errors import ColumnError, NotEnoughDataError
from sparkcurves.operators.study import Study, TunedModels
from sparkcurves.plans import studies
from sparkcurves.sources.tables import car_observations, load_cars, table_path
from tests.support import brute_force as brute
from tests.support import odd_tables
from tests.support.frames import assert_rows_equal, collect_to_pandas

# Limited by the precision of the dense smoothing spline used as the reference.
TOLERANCE = {"rtol": 1e-5, "atol": 1e-5}


@pytest.fixture(scope="module")
def runs(cars):
    return [brute.Repetition(cars, 26 + rep) for rep in range(10)]


@pytest.fixture(scope="module")
def boards(runs):
    scores = pd.concat([run.leaderboard for run in runs], keys=range(10), names=["rep"])
    return scores.reset_index("rep")


def expected_stage_scores(runs) -> pd.DataFrame:
    means = pd.DataFrame([run.family_scores() for run in runs]).mean()
    stages = {
        "knots": runs[0].knots,
        "basis": runs[0].basis_scores(),
        "local": runs[0].degrees,
        "holdout": runs[0].leaderboard,
        "repeated": brute.flag_best({"family": means.index, "mse": means}, "mse"),
    }
    return pd.DataFrame(
        {"stage": stage, "candidate": str(row[0]), "mse": row[-2], "is_best": row[-1]}
        for stage, scores in stages.items()
        for row in scores.itertuples(index=False)
    )


def test_full_study_reports_and_publishes_every_stage(
    spark, data_dir, runs, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "sparkcurves"):
        result = studies.model_study(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        result, expected_stage_scores(runs), ["stage", "candidate"], **TOLERANCE
    )
    n_train = len(runs[0].train)
    n_test = len(runs[0].test)
    assert (
        f"{n_train + n_test} rows, {n_train} to train and {n_test} to test"
        in caplog.text
    )
    sizes = {
        "fitted_curves": 1600,
        "repetition_scores": 40,
        "family_scores": 10,
        "knot_scores": 10,
    }
    assert {name: len(pd.read_parquet(tmp_path / name)) for name in sizes} == sizes
    summary = pd.read_parquet(tmp_path / "family_summary")
    assert {"whisker_lo", "n_outliers", "sd_mse"} < set(summary)
    assert summary.outliers.map(len).tolist() == summary.n_outliers.tolist()


def test_stored_study_predicts_without_training_data(
    spark, data_dir, runs, requests, tmp_path
):
    run = runs[0]
    input_dir = shutil.copytree(data_dir, tmp_path / "tables")
    input_dir.chmod(0o700)
    result = studies.predict_from_stored_study(
        spark, str(input_dir), str(tmp_path / "study")
    )
    (input_dir / "cars.parquet").unlink()
    expected = requests[["request_id"]].assign(
        k=run.settings["regression_spline"],
        local_degree=run.settings["local"],
        **{
            f"{name}_mpg": model(requests.horsepower)
            for name, model in run.models.items()
        },
    )
    assert_rows_equal(result, expected, **TOLERANCE)
    params = pd.read_parquet(tmp_path / "study" / "chosen_settings").iloc[0]
    assert params.bandwidth == pytest.approx(brute.silverman_bandwidth(run.train.x))
    np.testing.assert_allclose(params.knots, brute.even_knots(run.train.x, params.k))


def test_study_falls_back_to_csv_with_custom_schema(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 60, 400).round(3)
    rows = pd.DataFrame({"id": range(400), "x": x, "y": rng.normal(np.sin(x / 9), 0.5)})
    export = rows.assign(seen="2025-01-06T10:00:00")
    invalid = export[:3].assign(
        id=[900, 901, 902], x=[None, "NaN", 1], seen=export.seen[:2]
    )
    export = pd.concat([export, export[::7], invalid])
    export.to_csv(tmp_path / "export.csv", index=False, na_rep="?")
    result = studies.run_study(
        spark,
        str(tmp_path / "absent"),
        "x",
        "y",
        repetitions=2,
        fallback=str(tmp_path / "export.csv"),
        row_id="id",
        schema="id bigint, x double, y double, seen timestamp_ntz",
        redelivered=True,
        local_method="approximate",
    )
    expected = expected_stage_scores(
        [brute.Repetition(rows, seed) for seed in (26, 27)]
    )
    assert_rows_equal(result, expected, ["stage", "candidate"], **TOLERANCE)


def test_study_falls_back_to_csv_exports(spark, data_dir, tmp_path):
    cars_df, *_ = load_cars(
        spark, str(tmp_path / "absent"), table_path(data_dir, "car_csv_lines")
    )
    cars = brute.usable(collect_to_pandas(cars_df), "car_id", "horsepower", "mpg")
    expected = expected_stage_scores(
        [brute.Repetition(cars, 26 + rep) for rep in range(10)]
    )
    result = studies.model_study_from_csv(spark, data_dir, str(tmp_path))
    assert_rows_equal(result, expected, ["stage", "candidate"], **TOLERANCE)
    assert pd.read_parquet(tmp_path / "sizes").loaded_from.tolist() == ["fallback"]


def test_study_reads_and_publishes_catalog_tables(spark, cars, runs, tmp_path):
    records = cars[["car_id", "horsepower", "mpg"]].assign(note="complete")
    incomplete = records[:5].assign(car_id=-99, note=None)
    spark.createDataFrame(pd.concat([records, incomplete])).write.saveAsTable(
        "spare_cars"
    )
    options = {"repetitions": 1, "output_dir": str(tmp_path), "database": "named_study"}
    result = studies.run_study(spark, "fleet.cars", fallback="spare_cars", **options)
    assert_rows_equal(
        result, expected_stage_scores(runs[:1]), ["stage", "candidate"], **TOLERANCE
    )
    assert_rows_equal(spark.table("named_study.knot_scores"), runs[0].knots, "k")
    sizes = spark.table("named_study.sizes").select(
        "n_rows", "loaded_from", "primary_outage"
    )
    assert sizes.collect() == [(len(cars), "fallback", "unknown")]


def test_non_source_error_does_not_trigger_fallback(spark, data_dir, monkeypatch):
    attempts = []

    def failing_study(observations, *args, **kwargs):
        attempts.append(observations)
        observations.selectExpr(
            "raise_error('a full disk, made up for the test')"
        ).collect()

    monkeypatch.setattr(studies, "Study", failing_study)
    with pytest.raises(PySparkException, match="a full disk"):
        studies.model_study(spark, data_dir)
    assert len(attempts) == 1


@pytest.mark.parametrize(
    ("predictor", "message"), [("torque", "no column"), ("maker", "numeric")]
)
def test_study_validates_columns(spark, data_dir, predictor, message):
    with pytest.raises(ColumnError, match=message):
        studies.run_study(spark, table_path(data_dir, "cars"), predictor)


@pytest.mark.parametrize("size", [0, 1, 11])
def test_study_requires_ten_training_rows(spark, tmp_path, size):
    input_dir = odd_tables.write(
        tmp_path, cars=odd_tables.build()["cars"].slice(0, size)
    )
    with pytest.raises(NotEnoughDataError, match="at least 10"):
        studies.model_study(spark, input_dir)


def test_knot_selection(spark, data_dir, runs):
    assert_rows_equal(studies.cv_select_knots(spark, data_dir), runs[0].knots, "k")


def test_fold_errors(spark, data_dir, runs):
    run = runs[0]
    learners = {("quadratic", None): brute.quadratic} | {
        ("regression_spline", k): brute.spline(brute.even_knots(run.train.x, k))
        for k in range(1, 11)
    }
    expected = [
        (
            model,
            k,
            fold,
            brute.n_scored(fit(train), held_out),
            brute.error(fit(train), held_out),
        )
        for (model, k), fit in learners.items()
        for fold, (train, held_out) in enumerate(run.folds)
    ]
    columns = ["model", "k", "fold", "n_scored", "mse"]
    assert_rows_equal(
        studies.cross_validate(spark, data_dir), pd.DataFrame(expected, columns=columns)
    )


def test_basis_comparison(spark, data_dir, runs):
    result = studies.cv_compare_basis_models(spark, data_dir)
    assert_rows_equal(result, runs[0].basis_scores(), "model", **TOLERANCE)


def test_local_degree_selection(spark, data_dir, runs):
    assert_rows_equal(
        studies.cv_select_local_degree(spark, data_dir), runs[0].degrees, "degree"
    )


def test_leaderboard_saves_reloadable_models(spark, data_dir, runs, tmp_path):
    result = studies.holdout_leaderboard(spark, data_dir, str(tmp_path))
    assert_rows_equal(result, runs[0].leaderboard, "model", **TOLERANCE)

    x = np.quantile(runs[0].train.x, [0.1, 0.5, 0.8]) + 0.3
    points = spark.createDataFrame(pd.DataFrame({"rep": 0, "x": x}))
    expected = [
        pd.DataFrame({"rep": 0, "x": x, "model": name, "fitted": model(x)})
        for name, model in runs[0].models.items()
    ]
    loaded_models = TunedModels.load(spark, str(tmp_path / "models"))
    assert_rows_equal(loaded_models.predict(points), pd.concat(expected), **TOLERANCE)


def test_holdout_predictions(spark, data_dir, runs):
    test = runs[0].test
    expected = pd.concat(
        test.assign(model=name, predicted_mpg=model(test.x))
        for name, model in runs[0].models.items()
    )
    columns = ["car_id", "model", "horsepower", "mpg", "predicted_mpg"]
    assert_rows_equal(
        studies.holdout_predictions(spark, data_dir), expected[columns], **TOLERANCE
    )


def test_fitted_curves(spark, data_dir, runs):
    train = runs[0].train
    x0 = brute.grid(runs[0].train)
    curves = {name: model(x0) for name, model in runs[0].models.items()}
    limits = train.y.min() - 0.2 * np.ptp(train.y), train.y.max() + 0.2 * np.ptp(
        train.y
    )
    curves["smoothing_spline"] = curves["smoothing_spline"].clip(*limits)
    expected = [
        pd.DataFrame({"model": name, "grid_no": range(400), "x0": x0, "fitted": values})
        for name, values in curves.items()
    ]
    assert_rows_equal(
        studies.fitted_curves(spark, data_dir), pd.concat(expected), **TOLERANCE
    )


def test_repeated_holdout(spark, data_dir, boards):
    assert_rows_equal(studies.repeated_holdout(spark, data_dir), boards, **TOLERANCE)


def test_family_comparison(spark, data_dir, runs, tmp_path):
    scores = pd.DataFrame([run.family_scores() for run in runs])
    stat_names = [
        "n_reps",
        "mean_mse",
        "sd_mse",
        "min_mse",
        "q1",
        "median_mse",
        "q3",
        "max_mse",
    ]
    expected = (
        scores.describe().set_axis(stat_names).T.rename_axis("family").reset_index()
    )
    result = studies.family_comparison(spark, data_dir, str(tmp_path))
    assert_rows_equal(result, brute.flag_best(expected, "mean_mse"), **TOLERANCE)
    per_repetition = scores.add_suffix("_mse").rename_axis("rep").reset_index()
    assert_rows_equal(
        pd.read_parquet(tmp_path / "family_scores"), per_repetition, **TOLERANCE
    )


def test_best_paradigm(spark, data_dir, runs):
    means = pd.DataFrame([run.family_scores() for run in runs]).mean().sort_values()
    result = collect_to_pandas(studies.best_paradigm(spark, data_dir)).iloc[0]
    top_means = [
        means.get(result.best_family, np.nan),
        means.get(result.second_family, np.nan),
    ]
    np.testing.assert_allclose(top_means, means[:2], **TOLERANCE)
    np.testing.assert_allclose(
        [result.best_mean, result.second_mean], means[:2], **TOLERANCE
    )


def test_knot_choice_stability(spark, data_dir, runs):
    expected = (
        pd.concat(run.knots for run in runs)
        .groupby("k", as_index=False)
        .agg(
            times_best=("is_best", "sum"),
            n_runs=("cv_mse", "count"),
            mean_cv_mse=("cv_mse", "mean"),
            sd_cv_mse=("cv_mse", "std"),
        )
    )
    assert_rows_equal(
        studies.knot_choice_stability(spark, data_dir), expected, rtol=1e-6
    )


def test_nested_selection(spark, data_dir, runs):
    def select_model(rep, run):
        test_mse = run.leaderboard.set_index("model").test_mse
        cv_mse = run.basis_scores().set_index("model").cv_mse.reindex(test_mse.index)
        cv_mse["local"] = run.degrees.cv_mse.min()
        best_model = next(iter(cv_mse.index[brute.best(cv_mse)]), None)
        return (
            rep,
            best_model,
            cv_mse.get(best_model),
            test_mse.get(best_model),
            test_mse.min(),
        )

    columns = ["rep", "chosen_model", "cv_mse", "test_mse", "lowest_test_mse"]
    expected = pd.DataFrame(
        [select_model(*pair) for pair in enumerate(runs)], columns=columns
    )
    assert_rows_equal(
        studies.nested_model_selection(spark, data_dir), expected, **TOLERANCE
    )


def test_resumed_study_computes_only_missing_repetitions(
    spark, data_dir, boards, tmp_path
):
    expected = boards[["rep", "model", "setting", "test_mse"]].assign(
        run_no=1 + (boards.rep > 3)
    )
    result = studies.resume_repeated_holdout(spark, data_dir, str(tmp_path))
    assert_rows_equal(result, expected, **TOLERANCE)

    written_paths = set(tmp_path.rglob("*"))
    result = studies.resume_repeated_holdout(spark, data_dir, str(tmp_path))
    assert_rows_equal(result, expected, **TOLERANCE)
    assert set(tmp_path.rglob("*")) == written_paths


def test_interrupted_run_keeps_completed_repetitions(
    spark, data_dir, tmp_path, monkeypatch
):
    def failing_study(observations, reps):
        if 2 in reps:
            raise ConnectionError("a failure made up for the test")
        return Study(observations, reps)

    cars = car_observations(spark, data_dir)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(studies, "Study", failing_study)
        studies.run_missing_repetitions(cars, range(10), str(tmp_path))
    result = studies.run_missing_repetitions(cars, range(3), str(tmp_path))
    assert dict(result.select("rep", "run_no").collect()) == {0: 1, 1: 1, 2: 2}


def test_partially_written_repetition_is_recomputed(
    spark, data_dir, boards, tmp_path: Path
):
    # Simulate the files left by an uncommitted write.
    uncommitted_dir = (
        tmp_path / "repetition_scores" / "000000000000-snapshot" / "v000001"
    )
    uncommitted_dir.mkdir(parents=True)
    boards[boards.rep == 2].assign(test_mse=-1.0).to_parquet(
        uncommitted_dir / "part-0.parquet"
    )
    result = studies.run_missing_repetitions(
        car_observations(spark, data_dir), [2], str(tmp_path)
    )
    expected = boards.loc[
        boards.rep == 2, ["rep", "model", "setting", "test_mse"]
    ].assign(run_no=1)
    assert_rows_equal(result, expected, **TOLERANCE)


def test_best_model_scores_prediction_requests(
    spark, data_dir, cars, requests, runs, tmp_path
):
    best = runs[0].leaderboard.query("is_best").iloc[0]
    expected = requests[["request_id"]].assign(
        model=best.model,
        setting=best.setting,
        predicted_mpg=runs[0].fit(best.model, cars)(requests.horsepower),
    )
    result = studies.train_and_score_best_model(spark, data_dir, str(tmp_path))
    assert_rows_equal(result, expected, **TOLERANCE)
    assert {path.name for path in tmp_path.iterdir()} == {
        "scores",
        "model",
        "predictions",
    }


def test_every_model_can_be_refitted_on_full_dataset(
    spark, data_dir, cars, requests, runs
):
    study = Study(car_observations(spark, data_dir))
    points = requests[["request_id"]].assign(x=requests.horsepower)
    for model, setting in runs[0].settings.items():
        if setting is None and model in ("regression_spline", "local"):
            continue
        predicted = (
            study.refit(model, setting).predict(spark.createDataFrame(points)).drop("x")
        )
        expected = points[["request_id"]].assign(
            fitted=runs[0].fit(model, cars)(points.x)
        )
        assert_rows_equal(predicted, expected, **TOLERANCE)
