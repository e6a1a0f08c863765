"""Prediction post-processing, scoring and model selection."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkcurves.functions.columns import ColumnOrName, quoted
from sparkcurves.functions.numeric import clamp, nan_to_null, round_significant
from sparkcurves.operators.joins import attach
from sparkcurves.operators.keys import GroupKeys, grouped
from sparkcurves.operators.observations import training_cells
from sparkcurves.operators.resampling import NUM_FOLDS

# Clipping limits extend the response range by this fraction on each side.
CLIP_MARGIN = 0.2

# Significant digits kept in fold averages. Further digits depend only on task completion order,
# which must not break ties between equivalent models.
_SCORE_DIGITS = 11
# Squared errors below this fraction of the squared response are rounding error and count as 0.
_EXACT_FIT_TOLERANCE = 1e-24

# Fits one model per key to the training cells and adds ``fitted`` to the points.
FitPredict = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


@grouped
def impute(points: DataFrame, training: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Replace a null or NaN ``fitted`` with the mean training response, and add ``was_imputed``."""
    means = training.groupBy(*by).agg(F.avg("y").alias("_mean"))
    fitted = nan_to_null("fitted")
    imputed_columns = {
        "fitted": F.coalesce(fitted, "_mean"),
        "was_imputed": fitted.isNull(),
    }
    return attach(points, means, by).withColumns(imputed_columns).drop("_mean")


@grouped
def clipping_limits(
    training: DataFrame, by: Sequence[str] = (), margin: float = CLIP_MARGIN
) -> DataFrame:
    """Return each group's ``lower`` and ``upper`` limits: its response range plus a margin."""
    min_y, max_y = F.min("y"), F.max("y")
    padding = (max_y - min_y) * margin
    return training.groupBy(*by).agg(
        (min_y - padding).alias("lower"), (max_y + padding).alias("upper")
    )


@grouped
def clip(
    points: DataFrame,
    training: DataFrame,
    by: Sequence[str] = (),
    margin: float = CLIP_MARGIN,
) -> DataFrame:
    """Add ``clipped``: ``fitted`` clamped to the ``clipping_limits`` of the training rows."""
    limits = clipping_limits(training, by, margin).toDF(*by, "_lower", "_upper")
    return (
        attach(points, limits, by)
        .withColumn("clipped", clamp("fitted", "_lower", "_upper"))
        .drop("_lower", "_upper")
    )


@grouped
def response_extremes(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each cell's minimum and maximum ``y`` as rows, which is all that ``clip`` needs."""
    return cells.select(*by, F.explode(F.array("min_y", "max_y")).alias("y"))


def cell_squared_error(fitted_col: str = "fitted") -> Column:
    """Return the sum of squared errors of a cell's observations for a single prediction."""
    return F.expr(f"ss + n * (y - {fitted_col}) * (y - {fitted_col})")


@grouped
def mean_squared_error(
    cells: DataFrame, by: Sequence[str] = (), extras: Sequence[Column] = ()
) -> DataFrame:
    """Compute each group's ``mse`` over the ``n_scored`` observations with a ``fitted`` value.

    ``mse`` is null if there are none. ``extras`` are additional aggregates over all of the group's
    cells.
    """
    n_scored = F.expr("nvl(sum(n) FILTER (WHERE fitted IS NOT NULL), 0)")
    sse = F.sum(cell_squared_error())
    sse = F.when(sse < F.expr("sum(n * y * y)") * _EXACT_FIT_TOLERANCE, 0.0).otherwise(
        sse
    )
    return cells.groupBy(*by).agg(
        n_scored.alias("n_scored"), F.try_divide(sse, n_scored).alias("mse"), *extras
    )


def mean_over_folds(mse: ColumnOrName, min_folds: Column | int) -> Column:
    """Aggregate fold errors to their unweighted mean, or null if fewer than ``min_folds`` exist."""
    return round_significant(
        F.when(F.count(mse) >= min_folds, F.avg(mse)), _SCORE_DIGITS
    )


@grouped
def average_folds(
    errors: DataFrame,
    by: Sequence[str],
    folds: int = NUM_FOLDS,
    skip_unscored: bool = False,
) -> DataFrame:
    """Aggregate per-fold ``mse`` into its unweighted mean ``cv_mse`` and standard error ``cv_se``.

    A candidate that fails in any fold gets a null score, unless ``skip_unscored`` is set, in which
    case the remaining folds are averaged.
    """
    min_folds = 1 if skip_unscored else folds
    n_scored_folds = F.count("mse")
    return errors.groupBy(*by).agg(
        F.sum("n_scored").alias("n_scored"),
        mean_over_folds("mse", min_folds).alias("cv_mse"),
        F.when(
            n_scored_folds >= min_folds,
            F.try_divide(F.stddev_samp("mse"), F.sqrt(n_scored_folds)),
        ).alias("cv_se"),
    )


@grouped
def fold_errors(
    cells: DataFrame,
    fit_predict: FitPredict,
    by: Sequence[str] = (),
    held_out: Sequence[int] = range(NUM_FOLDS),
    labels: Sequence[str] = (),
) -> DataFrame:
    """Cross-validate a model and return its error on each held-out fold of ``cells``.

    ``fit_predict`` is called once, with the group keys under their reserved names and ``fold`` as
    an extra key. If it predicts with several candidate models, ``labels`` names the columns that
    identify them.
    """
    keys = [*by, "fold"]
    validation_cells = cells.filter(F.col("fold").isin(*held_out))
    predictions = fit_predict(
        training_cells(cells, by, held_out), validation_cells, keys
    )
    return mean_squared_error(predictions, [*keys, *labels])


def sort_key_from_list(column: str, ordered_values: Sequence[str]) -> Column:
    """Return a sort key that orders ``column`` by position in ``ordered_values``."""
    return F.array_position(F.lit(list(ordered_values)), F.col(column))


def mark_best(
    scores: DataFrame,
    score_col: str,
    tiebreakers: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_best``, flagging each group's lowest score, with ``tiebreakers`` sorted ascending.

    A null or NaN score is never selected. The window covers a group's candidates, not its
    observations.
    """
    score = nan_to_null(score_col)
    group_window = Window.partitionBy(*map(quoted, by))
    keys = GroupKeys(by)
    rank = F.row_number().over(
        group_window.orderBy(score.asc_nulls_last(), *tiebreakers)
    )
    return scores.withColumn(keys.outside("is_best"), score.isNotNull() & (rank == 1))
