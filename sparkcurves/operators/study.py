"""Model comparison: split, tune by cross-validation, refit, and evaluate on the test set."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcurves.functions.numeric import clamp
from sparkcurves.operators.curves import MODEL_COLUMNS, Curves, grid_over
from sparkcurves.operators.designs import (
    QUADRATIC,
    cubic_spline,
    explode_models,
    ranges,
)
from sparkcurves.operators.fold_cells import build_experiment_cells
from sparkcurves.operators.joins import (
    attach,
    attach_bounded,
    explode_values,
    join_null_safe,
)
from sparkcurves.operators.least_squares import LeastSquares, fit_models, make_cv_splits
from sparkcurves.operators.local import LocalModel, Method, bandwidths
from sparkcurves.operators.observations import merge_cells, training_cells
from sparkcurves.operators.resampling import NUM_FOLDS, SEED, TEST_FOLD, TRAIN_FRACTION
from sparkcurves.operators.scoring import (
    clipping_limits,
    fold_errors,
    sort_key_from_list,
    mark_best,
    mean_over_folds,
    mean_squared_error,
    response_extremes,
)
from sparkcurves.operators.smoothing import fit_budgeted_splines
from sparkcurves.operators.tuning import get_held_out_errors, make_local_fit_predict
from sparkcurves.workspace import run_concurrently, materialize

# Candidate models in tie-break order, for the test leaderboard and the basis model comparison.
MODELS = ("quadratic", "regression_spline", "smoothing_spline", "local")
BASIS_MODELS = ("quadratic", "smoothing_spline", "regression_spline")

# Default hyperparameter grids.
KNOT_COUNTS = tuple(range(1, 11))
LOCAL_DEGREES = (1, 2)

_MODEL_KEYS = ("rep", "model")
_ERROR_COLUMNS = ("rep", "model", "setting", "fold", "n_scored", "mse")


@dataclass(frozen=True)
class StudySettings:
    """Split and hyperparameter settings for a study. Repetition ``rep`` uses ``seed + rep``."""

    seed: int = SEED
    train_share: float = TRAIN_FRACTION
    folds: int = NUM_FOLDS
    knot_counts: Sequence[int] = KNOT_COUNTS
    local_degrees: Sequence[int] = LOCAL_DEGREES
    local_method: Method = "exact"


@dataclass(frozen=True)
class TunedModels:
    """The four tuned models of each repetition, fitted on its full training set."""

    curves: Curves
    local: LocalModel

    def predict(self, points: DataFrame) -> DataFrame:
        """Return one row per point (``rep``, ``x``) and ``model``, with its ``fitted`` value."""
        basis_predictions = self.curves.predict(
            explode_values(points, "model", BASIS_MODELS)
        )
        return basis_predictions.unionByName(
            self.local.predict(points.withColumn("model", F.lit("local")))
        )

    def predict_side_by_side(self, points: DataFrame) -> DataFrame:
        """Add a prediction column named after each model to points with ``rep`` and ``x``."""
        points = self.local.predict(points, "local")
        for model in BASIS_MODELS:
            points = self.curves.only("model", model).predict(points, model)
        return points

    def settings(self) -> DataFrame:
        """Return the selected ``k``, ``knots``, ``local_degree`` and ``bandwidth`` per ``rep``."""
        splines = self.curves.table.filter("model = 'regression_spline'")
        knots = splines.selectExpr("rep", "size(knots) AS k", "knots")
        return (
            self.local.table.groupBy("rep")
            .agg(F.max("degree").alias("local_degree"), F.max("h").alias("bandwidth"))
            .join(F.broadcast(knots), "rep", "left")
        )

    def save(self, path: str) -> Self:
        """Save the models under ``path`` and return the stored copies."""
        return TunedModels(
            self.curves.save(f"{path}/curves"), self.local.save(f"{path}/local")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the models most recently saved under ``path``."""
        curves = Curves.load(spark, f"{path}/curves", _MODEL_KEYS)
        local = LocalModel.load(spark, f"{path}/local", ["rep"])
        return cls(curves, replace(local, few_groups=True))


def _fit_predict_budgeted_spline(
    training: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return fit_budgeted_splines(training, keys).predict(points)


def _label_smoothing_errors(errors: DataFrame) -> DataFrame:
    labels = {"model": F.lit("smoothing_spline"), "setting": F.lit(None).cast("int")}
    return errors.withColumns(labels).select(*_ERROR_COLUMNS)


def _select_best_settings(scores: DataFrame) -> DataFrame:
    """Keep the best setting per repetition and model, or the only row of an untuned model.

    A tunable model with no best setting gets a null setting and test error, and zero scored rows.
    """
    rank_window = Window.partitionBy(*_MODEL_KEYS).orderBy(F.desc("is_best"))
    is_usable = F.expr("is_best OR setting IS NULL")
    return (
        scores.withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .select(
            *_MODEL_KEYS,
            F.when(is_usable, F.col("setting")).alias("setting"),
            "cv_mse",
            F.when(is_usable, F.col("n_test")).otherwise(0).alias("n_scored"),
            F.when(is_usable, F.col("test_mse")).alias("test_mse"),
        )
    )


class Study:
    """Compares the four models on the observations, once for each repetition in ``reps``.

    The observations are aggregated once into ``cells`` per repetition and fold, and later stages
    read only those. The test set is treated as an extra fold that is never used for training, so
    a single pass cross-validates, refits and scores a model. Tuning uses only the training folds.
    Stages run lazily when a report first needs them, and every report has a ``rep`` column.
    Tables broadcast by this class have a few rows per repetition, regardless of input size.

    The smoothing spline has no hyperparameter, so the leaderboard does not cross-validate it. If
    ``basis_scores`` is also needed, pass those repetitions as ``compared`` to share a single fit.
    """

    def __init__(
        self,
        observations: DataFrame,
        reps: Sequence[int] = (0,),
        settings: StudySettings = StudySettings(),
        compared: Sequence[int] = (),
    ):
        self.reps = list(reps)
        self._compared = list(compared)
        self.settings = settings
        self._experiment = build_experiment_cells(
            observations, reps, settings.seed, settings.folds, settings.train_share
        )
        self.cells = self._experiment.cells
        self._spark = observations.sparkSession
        self._is_test = F.col("fold") == TEST_FOLD
        self._training = self.cells.filter(~self._is_test)
        self._all_folds = [TEST_FOLD, *range(settings.folds)]

    def sizes(self) -> DataFrame:
        """Return the total, training and test row counts for each repetition."""
        n_rows = F.sum("n")
        n_test = F.sum(F.when(self._is_test, F.col("n")).otherwise(0))
        return self.cells.groupBy("rep").agg(
            n_rows.alias("n_rows"),
            (n_rows - n_test).alias("n_train"),
            n_test.alias("n_test"),
        )

    def basis_fold_errors(self) -> DataFrame:
        """Return the validation error per fold for the quadratic and each spline knot count."""
        return self._least_squares_errors().filter(~self._is_test)

    def knot_scores(self) -> DataFrame:
        """Return the regression spline's cross-validation error for each knot count ``k``."""
        spline_errors = self._least_squares_errors().filter(
            "model = 'regression_spline'"
        )
        return self._scores(spline_errors).selectExpr(
            "rep", "setting AS k", "cv_mse", "is_best"
        )

    def local_scores(self) -> DataFrame:
        """Return the cross-validation error of local regression for each ``degree``."""
        scores = self._scores(self._local_errors)
        return scores.selectExpr(
            "rep", "setting AS degree", "n_scored", "cv_mse", "is_best"
        )

    def basis_scores(self, reps: Sequence[int] | None = None) -> DataFrame:
        """Return the CV errors of the quadratic and both splines for ``reps`` (default: all)."""
        reps = list(reps or self.reps)
        errors = run_concurrently(
            self._spark,
            self._least_squares_errors,
            lambda: self._smoothing_fold_errors(reps),
        )
        scores = _select_best_settings(self._scores(*errors)).filter(
            F.col("rep").isin(reps)
        )
        scores = scores.selectExpr("rep", "model", "setting AS k", "cv_mse")
        return mark_best(
            scores, "cv_mse", [sort_key_from_list("model", BASIS_MODELS)], ["rep"]
        )

    def leaderboard(self) -> DataFrame:
        """Return each tuned model's ``setting`` and its error on the test rows it can predict."""
        scores = self._tested.drop("cv_mse")
        return mark_best(
            scores, "test_mse", [sort_key_from_list("model", MODELS)], ["rep"]
        )

    def honest_choice(self) -> DataFrame:
        """Return the model chosen by cross-validation, its test error, and the lowest test error.

        Selecting by test error is optimistic; the gap between the two shows the selection bias.
        """
        errors, smoothing_errors = run_concurrently(
            self._spark,
            self._holdout_errors,
            lambda: self._smoothing_fold_errors(self.reps),
        )
        scores = _select_best_settings(self._scores(*errors, smoothing_errors))
        return (
            mark_best(scores, "cv_mse", [sort_key_from_list("model", MODELS)], ["rep"])
            .groupBy("rep")
            .agg(
                F.expr("max(model) FILTER (WHERE is_best) AS chosen_model"),
                F.expr("max(cv_mse) FILTER (WHERE is_best) AS cv_mse"),
                F.expr("max(test_mse) FILTER (WHERE is_best) AS test_mse"),
                F.min("test_mse").alias("lowest_test_mse"),
            )
        )

    def models(self, reps: Sequence[int] | None = None) -> TunedModels:
        """Return the tuned models on the leaderboard for ``reps`` (default: all)."""
        rep_filter = F.col("rep").isin(list(reps or self.reps))
        best_settings = F.broadcast(
            self._tested.filter(rep_filter).select(*_MODEL_KEYS, "setting")
        )
        refits = self._least_squares.table.filter(self._is_test)
        tuned = join_null_safe(
            refits, best_settings, _MODEL_KEYS, "semi", F.expr("k = nvl(setting, 0)")
        )
        smoothing = self._smoothing.table.filter(self._is_test & rep_filter)
        smoothing = smoothing.withColumn("model", F.lit("smoothing_spline"))
        columns = [*_MODEL_KEYS, *MODEL_COLUMNS]
        curves = tuned.select(*columns).unionByName(smoothing.select(*columns))

        degrees = best_settings.filter("model = 'local'").selectExpr(
            "rep", "setting AS degree"
        )
        local_params = F.broadcast(
            bandwidths(self._training, ["rep"]).join(degrees, "rep")
        )
        cells = merge_cells(self._training, ["rep"]).select("rep", "x", "n", "y")
        max_degree = max(self.settings.local_degrees)
        method = self.settings.local_method
        local = materialize(cells.join(local_params, "rep"))
        return TunedModels(
            Curves(curves, _MODEL_KEYS, segmented=self._smoothing.segmented),
            LocalModel(local, ["rep"], max_degree, method, few_groups=True),
        )

    def test_predictions(self) -> DataFrame:
        """Return one row per test observation and ``model``, with its ``fitted`` value."""
        points = self.cells.filter(self._is_test).select("rep", "x")
        test_rows = (
            self._experiment.rows().filter("split = 'test'").drop("split", "fold")
        )
        return attach(test_rows, self.models().predict(points), ["rep", "x"])

    def curves(self, models: TunedModels | None = None) -> DataFrame:
        """Evaluate tuned models on a grid over the training range, clipping the smoothing spline.

        Pass ``models`` to reuse models from this study; by default all repetitions are evaluated.
        """
        models = models or self.models()
        predictions = models.predict(
            materialize(grid_over(models.local.table, ["rep"]))
        )
        limits = clipping_limits(response_extremes(self._training, ["rep"]), ["rep"])
        clipped = F.when(
            F.col("model") == "smoothing_spline", clamp("fitted", "lower", "upper")
        )
        return attach_bounded(predictions, limits, ["rep"]).select(
            *_MODEL_KEYS,
            "grid_no",
            F.col("x").alias("x0"),
            clipped.otherwise(F.col("fitted")).alias("fitted"),
        )

    def refit(self, model: str, setting: int | None) -> Curves | LocalModel:
        """Fit one of the ``MODELS`` on all observations, including the test set."""
        if model not in MODELS:
            raise ValueError(
                f"the model must be one of {', '.join(MODELS)}, not {model!r}"
            )
        cells = self.cells.filter(F.col("rep") == self.reps[0])
        if model == "local":
            return LocalModel.fit(
                merge_cells(cells), setting, method=self.settings.local_method
            )
        if model == "smoothing_spline":
            return fit_budgeted_splines(merge_cells(cells))
        design = QUADRATIC if model == "quadratic" else cubic_spline(setting)
        return fit_models(cells, [design]).only("model", model)

    def _scores(self, *errors: DataFrame) -> DataFrame:
        """Aggregate fold errors to one row per setting and flag each model's best as ``is_best``.

        Local regression skips folds it cannot score; the other models require every fold. The row
        count depends only on the settings, so ranking runs in one partition to avoid a shuffle.
        """
        min_folds = F.when(F.col("model") == "local", 1).otherwise(self.settings.folds)
        mse, n_scored = F.col("mse"), F.col("n_scored")
        scores = (
            reduce(DataFrame.unionByName, errors)
            .coalesce(1)
            .groupBy(*_MODEL_KEYS, "setting")
            .agg(
                F.sum(F.when(~self._is_test, n_scored)).alias("n_scored"),
                mean_over_folds(F.when(~self._is_test, mse), min_folds).alias("cv_mse"),
                F.sum(F.when(self._is_test, n_scored).otherwise(0)).alias("n_test"),
                F.max(F.when(self._is_test, mse)).alias("test_mse"),
            )
        )
        return mark_best(scores, "cv_mse", ["setting"], _MODEL_KEYS)

    @cached_property
    def _least_squares(self) -> Curves:
        models = [QUADRATIC, *map(cubic_spline, self.settings.knot_counts)]
        cells_with_range = self.cells.join(
            F.broadcast(ranges(self._training, ["rep"])), "rep"
        )
        fitter = LeastSquares.of_models(models, ["rep", "k"])
        fits = fitter.fit(
            explode_models(cells_with_range, models), make_cv_splits(self._all_folds)
        )
        return fits.materialized()

    def _least_squares_errors(self) -> DataFrame:
        errors = get_held_out_errors(self._least_squares)
        setting = F.when(F.col("model") != "quadratic", F.col("k"))
        return errors.withColumn("setting", setting).select(*_ERROR_COLUMNS)

    @cached_property
    def _local_errors(self) -> DataFrame:
        fit_predict = make_local_fit_predict(
            self.settings.local_degrees, method=self.settings.local_method
        )
        cells = self.cells.select("rep", "fold", "x", "n", "y", "ss")
        errors = fold_errors(cells, fit_predict, ["rep"], self._all_folds, ["degree"])
        labels = {"model": F.lit("local"), "setting": F.col("degree")}
        return materialize(errors.withColumns(labels).select(*_ERROR_COLUMNS))

    @cached_property
    def _smoothing(self) -> Curves:
        training_sets = merge_cells(self._training, ["rep"]).withColumn(
            "fold", F.lit(TEST_FOLD)
        )
        if self._compared:
            cells = self.cells.filter(F.col("rep").isin(self._compared))
            folds = self._all_folds[1:]
            training_sets = training_sets.unionByName(
                training_cells(cells, ["rep"], folds)
            )
        return fit_budgeted_splines(training_sets, ["rep", "fold"])

    @cached_property
    def _smoothing_errors(self) -> DataFrame:
        held_out = self.cells.filter(self._is_test | F.col("rep").isin(self._compared))
        errors = mean_squared_error(self._smoothing.predict(held_out), ["rep", "fold"])
        return _label_smoothing_errors(
            materialize(errors) if self._compared else errors
        )

    def _smoothing_fold_errors(self, reps: list[int]) -> DataFrame:
        if set(reps) <= set(self._compared):
            return self._smoothing_errors.filter(~self._is_test)
        cells = self.cells.filter(F.col("rep").isin(reps))
        folds = range(self.settings.folds)
        return _label_smoothing_errors(
            fold_errors(cells, _fit_predict_budgeted_spline, ["rep"], folds)
        )

    def _holdout_errors(self) -> list[DataFrame]:
        """Concurrently compute the held-out errors required for the leaderboard."""
        return run_concurrently(
            self._spark,
            self._least_squares_errors,
            lambda: self._local_errors,
            lambda: self._smoothing_errors.filter(self._is_test),
        )

    @cached_property
    def _tested(self) -> DataFrame:
        return materialize(
            _select_best_settings(self._scores(*self._holdout_errors()))
        ).coalesce(1)
