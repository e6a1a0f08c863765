from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from sparkcurves import cli
from sparkcurves.errors import WorkspaceError
from sparkcurves.sources.publishing import read_published
from sparkcurves.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    configure_shared_folder,
)
from tests.support import brute_force as brute
from tests.support.frames import assert_rows_equal


def test_list_prints_jobs_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"model_study", "stream_unit_curves"} < set(descriptions)
    assert all(text.endswith(".") for text in descriptions.values())


def test_run_executes_named_job_and_publishes_result(spark, data_dir, tmp_path, capsys):
    cli.main(["run", "polynomial_regression", data_dir, "--output", str(tmp_path)])
    assert "train_mse" in capsys.readouterr().out
    assert read_published(spark, str(tmp_path / "result")).count() == 2


def test_study_accepts_custom_predictor_and_response_columns(spark, tmp_path):
    rng = np.random.default_rng(2)
    hours = rng.integers(0, 48, 600)
    load = rng.normal(20 * np.sin(hours / 4), 3)
    readings = pd.DataFrame(
        {"x": [f"m{i}" for i in range(600)], "hour.utc": hours, "kW h": load}
    )
    readings.to_parquet(tmp_path / "readings.parquet")
    column_args = ["--row-id", "x", "--predictor", "hour.utc", "--response", "kW h"]
    options = [
        "--repetitions",
        "2",
        "--seed",
        "-3",
        "--output",
        str(tmp_path / "study"),
    ]
    cli.main(["study", str(tmp_path / "readings.parquet"), *column_args, *options])

    summary_df = read_published(spark, str(tmp_path / "study" / "family_summary"))
    mse_by_family = dict(summary_df.select("family", "mean_mse").collect())
    assert mse_by_family["basis"] < 15 < mse_by_family["polynomial"]


def test_curves_estimates_unit_and_pooled_curves_from_named_table(spark, tmp_path):
    rng = np.random.default_rng(3)
    day = rng.uniform(0.2, 0.9, 300)
    doses = pd.DataFrame(
        {"x": rng.choice(["ann", "bo"], 300), "day": day, "mg": np.sin(day)}
    )
    spark.createDataFrame(pd.concat([doses, doses[:50]]).reset_index()).createTempView(
        "doses"
    )
    column_args = ["--unit", "x", "--time", "day", "--value", "mg", "--row-id", "index"]
    smoothing_args = [
        "--kernel",
        "biweight",
        "--bandwidth",
        "0.1",
        "--pooled-bandwidth",
        "0.05",
    ]
    output_args = ["--points", "9", "--output", str(tmp_path), "--database", "ward"]
    cli.main(["curves", "doses", *column_args, *smoothing_args, *output_args])

    def fit_curve(patient: str | None, samples: pd.DataFrame, h: float) -> pd.DataFrame:
        t0 = np.linspace(day.min(), day.max(), 9)
        weights = brute.kernel(samples.day, t0, h, "biweight")
        return pd.DataFrame({"x": patient, "is_pooled": not patient, "t0": t0}).assign(
            n_support=(weights > 0).sum(axis=1),
            smooth=brute.weighted_means(weights, samples.mg),
        )

    expected = [fit_curve(*group, 0.1) for group in doses.groupby("x")] + [
        fit_curve(None, doses, 0.05)
    ]
    assert_rows_equal(spark.table("ward.curves"), pd.concat(expected))


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="sparkcurves: cannot read"):
        cli.main(["study", str(tmp_path / "absent"), "--output", str(tmp_path)])


def test_materialize_checkpoints_to_configured_shared_folder(spark):
    materialize(spark.range(3))
    assert (
        spark.conf.get(SHARED_FOLDER_SETTING) in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_without_shared_folder_raises_workspace_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WorkspaceError, match=SHARED_FOLDER_SETTING):
        configure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
