"""The model study and its stages: train/test split, tuning and holdout evaluation."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkcurves.errors import NotEnoughDataError
from sparkcurves.operators.curves import Curves
from sparkcurves.operators.families import by_family, leading_families, verdict
from sparkcurves.operators.joins import attach
from sparkcurves.operators.local import LocalModel, Method
from sparkcurves.operators.observations import to_observations
from sparkcurves.operators.resampling import SEED
from sparkcurves.operators.study import MODELS, StudySettings, Study, TunedModels
from sparkcurves.sources.catalog import Destination
from sparkcurves.sources.fallback import Loaded, Source, load_with_fallback
from sparkcurves.sources.keyed_table import KeyedTable
from sparkcurves.sources.publishing import publish, read_published
from sparkcurves.sources.tables import (
    car_observations,
    read_exports,
    request_points,
    table_path,
)
from sparkcurves.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    unique_folder_path,
)

log = logging.getLogger(__name__)

REPETITIONS = 10
# Repetitions in a batch share passes over the data, but an interruption loses the whole batch.
REPS_PER_COMMIT = 2

# Maps each study stage to its (table, candidate column, score column).
_STAGES = {
    "knots": ("knot_scores", "k", "cv_mse"),
    "basis": ("basis_scores", "model", "cv_mse"),
    "local": ("local_scores", "degree", "cv_mse"),
    "holdout": ("holdout_scores", "model", "test_mse"),
    "repeated": ("family_summary", "family", "mean_mse"),
}


def _compute_family_scores(leaderboard: DataFrame) -> DataFrame:
    return by_family(leaderboard.withColumnRenamed("test_mse", "mse"), ["rep"])


def _build_repeated_study(spark: SparkSession, data_dir: str) -> Study:
    return Study(car_observations(spark, data_dir), range(REPETITIONS))


def _filter_first_repetition(report: DataFrame) -> DataFrame:
    return report.filter("rep = 0").drop("rep")


def _publish_load_report(loaded: Loaded[Study], results: Destination) -> None:
    """Publish and log the row counts and source used, recording any primary source failure."""
    outage_type, _, message = loaded.outage or (None, None, None)
    metadata = {
        "loaded_from": loaded.source,
        "primary_outage": outage_type,
        "primary_error": message,
    }
    labels = {name: F.lit(value).cast("string") for name, value in metadata.items()}
    sizes = results.publish(
        _filter_first_repetition(loaded.result.sizes()).withColumns(labels), "sizes"
    )
    log.info(
        "Loaded %d rows, %d to train and %d to test, from the %s source",
        *sizes.first()[:4],
    )


def _publish_reports(study: Study, results: Destination) -> dict[str, DataFrame]:
    """Publish a study's tables and models concurrently, and return the tables by name."""
    leaderboard = study.leaderboard()

    def save_models_and_compute_curves() -> DataFrame:
        models = study.models(reps=[0]).save(f"{results.folder}/models")
        results.publish(_filter_first_repetition(models.settings()), "chosen_settings")
        return _filter_first_repetition(study.curves(models))

    report_builders = {
        "knot_scores": lambda: _filter_first_repetition(study.knot_scores()),
        "basis_scores": lambda: _filter_first_repetition(study.basis_scores(reps=[0])),
        "local_scores": lambda: _filter_first_repetition(study.local_scores()),
        "holdout_scores": lambda: _filter_first_repetition(leaderboard),
        "fitted_curves": save_models_and_compute_curves,
        "repetition_scores": lambda: leaderboard,
        "family_scores": lambda: _compute_family_scores(leaderboard),
        "family_summary": lambda: verdict(_compute_family_scores(leaderboard)),
    }

    def publish_report(name: str) -> DataFrame:
        return results.publish(report_builders[name](), name)

    published = run_concurrently(
        leaderboard.sparkSession,
        *[partial(publish_report, name) for name in report_builders],
    )
    return dict(zip(report_builders, published))


def run_study(
    spark: SparkSession,
    source: str,
    predictor: str = "horsepower",
    response: str = "mpg",
    seed: int = SEED,
    repetitions: int = REPETITIONS,
    output_dir: str | None = None,
    fallback: str | None = None,
    row_id: str = "car_id",
    schema: StructType | str | None = None,
    redelivered: bool = False,
    local_method: Method = "exact",
    database: str | None = None,
) -> DataFrame:
    """Run the full study on any pair of numeric columns and publish all output tables.

    Args:
        spark: The Spark session.
        source: The name of a table or view in the catalog, or the path of a Parquet table.
        predictor: The predictor column. Rows with non-finite values are dropped.
        response: The response column. Rows with non-finite values are dropped.
        seed: The seed of the first repetition, incremented by 1 for each subsequent repetition.
        repetitions: The number of times to split, tune and evaluate. The published tuning scores,
            holdout scores, curves and models come from the first repetition.
        output_dir: The output folder. Defaults to a new folder under the shared folder.
        fallback: A table name, table path or CSV exports, used only if the source is unknown,
            missing or corrupt. Fallback rows with any missing field are dropped. The ``sizes``
            table records which source was used and why the primary failed.
        row_id: A unique row identifier column, used to assign splits and folds.
        schema: The schema of the CSV exports, which have headers and use '?' for missing values.
            Defaults to the car export schema.
        redelivered: Whether the input may repeat a row under the same id. If so, rows are
            deduplicated.
        local_method: 'exact', or 'approximate' for a high-cardinality predictor.
        database: A database in which to also register the score, curve and summary tables.

    Returns:
        One row per ``stage`` and ``candidate``, with its ``mse`` and an ``is_best`` flag.

    Raises:
        SourceError: Neither the source nor the fallback can be read.
        ColumnError: A column is missing, or the predictor or response is not numeric.
        NotEnoughDataError: There are fewer training rows than folds.
    """
    if repetitions < 1:
        raise ValueError(f"a study needs at least one repetition, not {repetitions}")
    results = Destination(
        resolve_output_folder(spark, output_dir, "model_study"), database
    )
    settings = StudySettings(seed=seed, local_method=local_method)

    def build_study(df: DataFrame, loaded_from: Source) -> Study:
        observations = to_observations(df, row_id, predictor, response)
        if redelivered:
            observations = observations.distinct()
        if redelivered or loaded_from == "fallback":
            # Materialize to avoid repeating CSV parsing and deduplication on each pass.
            observations = materialize(observations)
        return Study(observations, range(repetitions), settings, compared=[0])

    loaded = load_with_fallback(
        spark, source, fallback, partial(read_exports, schema=schema), build_study
    )
    _publish_load_report(loaded, results)
    tables = _publish_reports(loaded.result, results)
    stage_scores = [
        tables[table].select(
            F.lit(stage).alias("stage"),
            F.col(candidate_col).cast("string").alias("candidate"),
            F.col(score_col).alias("mse"),
            "is_best",
        )
        for stage, (table, candidate_col, score_col) in _STAGES.items()
    ]
    return reduce(DataFrame.unionByName, stage_scores)


def model_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study of mpg on horsepower and flag the best candidate in each stage."""
    primary = table_path(data_dir, "cars")
    fallback = table_path(data_dir, "car_csv_lines")
    return run_study(spark, primary, fallback=fallback, output_dir=output_dir)


def model_study_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study from the fallback CSV exports by simulating a primary source outage."""
    primary = unique_folder_path(spark, "absent")
    fallback = table_path(data_dir, "car_csv_lines")
    return run_study(spark, primary, fallback=fallback, output_dir=output_dir)


def predict_with_study(points: DataFrame, folder: str) -> DataFrame:
    """Predict at each point's ``x`` using only the artifacts ``run_study`` saved in ``folder``.

    Adds the selected ``k`` and ``local_degree``, and one prediction column per model in ``MODELS``.
    """
    spark = points.sparkSession
    models = TunedModels.load(spark, f"{folder}/models")
    predictions = models.predict_side_by_side(points.withColumn("rep", F.lit(0))).drop(
        "rep"
    )
    best_params = read_published(spark, f"{folder}/chosen_settings")
    return attach(predictions, best_params.select("k", "local_degree"))


def predict_from_stored_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study, then score each request with the four saved models."""
    folder = resolve_output_folder(spark, output_dir, "predict_from_stored_study")
    model_study(spark, data_dir, folder)
    predictions = predict_with_study(request_points(spark, data_dir), folder)
    prediction_cols = [F.col(model).alias(f"{model}_mpg") for model in MODELS]
    return predictions.select("request_id", "k", "local_degree", *prediction_cols)


def cv_select_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cubic regression spline's knot count by 10-fold CV on the training set."""
    return Study(car_observations(spark, data_dir)).knot_scores().drop("rep")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold MSE for the quadratic and for each spline knot count."""
    errors = Study(car_observations(spark, data_dir)).basis_fold_errors()
    return errors.selectExpr("model", "setting AS k", "fold", "n_scored", "mse")


def cv_compare_basis_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quadratic, smoothing spline and best regression spline on shared folds."""
    return Study(car_observations(spark, data_dir)).basis_scores().drop("rep")


def cv_select_local_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between local linear and local quadratic regression, with a bandwidth per fold."""
    return Study(car_observations(spark, data_dir)).local_scores().drop("rep")


def holdout_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the four tuned models on the full training set, save them, and rank by test MSE."""
    study = Study(car_observations(spark, data_dir))
    study.models().save(
        f"{resolve_output_folder(spark, output_dir, 'holdout_leaderboard')}/models"
    )
    return study.leaderboard().drop("rep")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tuned model's test set predictions, from which the leaderboard is computed."""
    predictions = Study(car_observations(spark, data_dir)).test_predictions()
    return predictions.selectExpr(
        "id AS car_id",
        "model",
        "x AS horsepower",
        "y AS mpg",
        "fitted AS predicted_mpg",
    )


def fitted_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fitted curves of the four tuned models over the training range, for plotting."""
    curves = Study(car_observations(spark, data_dir)).curves().drop("rep")
    return publish(
        curves,
        f"{resolve_output_folder(spark, output_dir, 'fitted_curves')}/fitted_curves",
    )


def repeated_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split, tune and evaluate with ten seeds so that results do not depend on a single split."""
    folder = resolve_output_folder(spark, output_dir, "repeated_holdout")
    return publish(
        _build_repeated_study(spark, data_dir).leaderboard(),
        f"{folder}/repetition_scores",
    )


def paradigm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test MSE per model family for each of the ten repetitions."""
    return _compute_family_scores(_build_repeated_study(spark, data_dir).leaderboard())


def best_paradigm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the family with the lowest mean test MSE over ten repetitions, and the runner-up."""
    return leading_families(paradigm_scores(spark, data_dir))


def family_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish box plot statistics per model family over ten repetitions, flagging the best."""
    folder = resolve_output_folder(spark, output_dir, "family_comparison")
    scores = publish(paradigm_scores(spark, data_dir), f"{folder}/family_scores")
    summary = publish(verdict(scores), f"{folder}/family_summary")
    box_plot_cols = ["min_mse", "q1", "median_mse", "q3", "max_mse"]
    return summary.select(
        "family", "n_reps", "mean_mse", "sd_mse", *box_plot_cols, "is_best"
    )


def knot_choice_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how the selected knot count varies across random splits."""
    return (
        _build_repeated_study(spark, data_dir)
        .knot_scores()
        .groupBy("k")
        .agg(
            F.count_if("is_best").alias("times_best"),
            F.count("cv_mse").alias("n_runs"),
            F.avg("cv_mse").alias("mean_cv_mse"),
            F.stddev_samp("cv_mse").alias("sd_cv_mse"),
        )
    )


def nested_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test MSE of the model selected by cross-validation with the best test MSE."""
    reps = range(REPETITIONS)
    return Study(car_observations(spark, data_dir), reps, compared=reps).honest_choice()


def run_missing_repetitions(
    observations: DataFrame,
    reps: Sequence[int],
    folder: str,
    reps_per_commit: int = REPS_PER_COMMIT,
) -> DataFrame:
    """Compute the repetitions not yet saved in ``folder`` and return all saved scores.

    Repetitions are committed atomically in batches of ``reps_per_commit``, so an interruption loses
    at most one batch. ``run_no`` identifies the call that computed each row.
    """
    table = KeyedTable(
        observations.sparkSession, f"{folder}/repetition_scores", ["rep", "model"]
    )
    completed = {}
    if table.exists():
        rep_stats = (
            table.read().groupBy("rep").agg(F.count("*"), F.max("run_no")).collect()
        )
        completed = {
            rep: run_no
            for rep, n_models, run_no in rep_stats
            if n_models == len(MODELS)
        }
    run_no = max(completed.values(), default=0) + 1
    for batch in batched(
        [rep for rep in reps if rep not in completed], reps_per_commit
    ):
        log.info("Run %d computes repetitions %s", run_no, batch)
        scores = (
            Study(observations, batch).leaderboard().withColumn("run_no", F.lit(run_no))
        )
        table.upsert(scores.select("rep", "model", "setting", "test_mse", "run_no"))
    return table.read()


def resume_repeated_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 4,
) -> DataFrame:
    """Run the first ``stop_after`` repetitions, then resume the study from the saved results."""
    folder = resolve_output_folder(spark, output_dir, "resume_repeated_holdout")
    cars = car_observations(spark, data_dir)
    run_missing_repetitions(cars, range(stop_after), folder)
    return run_missing_repetitions(cars, range(REPETITIONS), folder)


def train_and_score_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the model with the lowest test MSE on all cars, save it and score all requests."""
    folder = resolve_output_folder(spark, output_dir, "train_and_score_best_model")
    study = Study(car_observations(spark, data_dir))
    scores = publish(study.leaderboard().drop("rep"), f"{folder}/scores")
    best = scores.filter("is_best").first()
    if best is None:
        raise NotEnoughDataError("no model could predict the test cars")
    study.refit(best.model, best.setting).save(f"{folder}/model")

    model = (LocalModel if best.model == "local" else Curves).load(
        spark, f"{folder}/model"
    )
    predictions = model.predict(
        request_points(spark, data_dir), "predicted_mpg"
    ).select(
        "request_id",
        F.lit(best.model).alias("model"),
        F.lit(best.setting).cast("int").alias("setting"),
        "predicted_mpg",
    )
    return publish(predictions, f"{folder}/predictions")
