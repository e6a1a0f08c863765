"""Cross-validated hyperparameter search for each model type.

Input cells must already be assigned to folds, so all candidates are compared on the same folds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkcurves.functions.kernel import silverman
from sparkcurves.operators.curves import Curves
from sparkcurves.operators.designs import (
    explode_knot_counts,
    assign_pieces,
    ranges,
    with_range,
)
from sparkcurves.operators.joins import (
    attach,
    attach_materialized,
    explode_values,
    join_null_safe,
)
from sparkcurves.operators.keys import GroupKeys, grouped
from sparkcurves.operators.least_squares import (
    LeastSquares,
    make_cv_splits,
    compute_leverage_curves,
)
from sparkcurves.operators.local import Method, unpivot_degrees, with_local_fits
from sparkcurves.operators.resampling import NUM_FOLDS
from sparkcurves.operators.scoring import (
    FitPredict,
    average_folds,
    cell_squared_error,
    fold_errors,
    mark_best,
)
from sparkcurves.operators.smoothing import fit_penalized_splines
from sparkcurves.workspace import materialize

MAX_SPEC_DEGREE = 3
# An observation with leverage this close to 1 fully determines part of the curve.
_LEVERAGE_THRESHOLD = 1 - 1e-10


def get_held_out_errors(fits: Curves) -> DataFrame:
    """Return the held-out errors of least-squares fits, using ``fold_errors`` column names."""
    keys = GroupKeys(fits.by)
    n_scored = "IF(test_mse IS NULL, 0, n_test) AS n_scored"
    return keys.reveal(
        keys.hide(fits.table).selectExpr(*keys.hidden, n_scored, "test_mse AS mse")
    )


def cross_validate(
    fitter: LeastSquares, cells: DataFrame, folds: int = NUM_FOLDS
) -> DataFrame:
    """Compute ``cv_mse`` and ``cv_se`` from cells with designs; null unless all fits are unique."""
    errors = get_held_out_errors(fitter.fit(cells, make_cv_splits(range(folds))))
    return average_folds(errors, fitter.keys, folds)


def _filter_supported_designs(
    x_values: DataFrame, keys: Sequence[str], min_values: int
) -> DataFrame:
    """Keep designs with at least ``min_values`` distinct x per interval in every training set.

    Holding out a fold removes exactly the values that have it as their ``only_fold``. Intervals
    are closed, so a value on a knot counts towards both adjacent intervals.
    """
    containing_pieces = F.expr(
        "sequence(IF(t = 0 AND piece > 0, piece - 1, piece), piece)"
    )
    return (
        assign_pieces(x_values)
        .select(*keys, "only_fold", F.explode(containing_pieces).alias("piece"))
        .groupBy(*keys, "piece", "only_fold")
        .count()
        .groupBy(*keys, "piece")
        .agg(F.expr("sum(count) - max(IF(only_fold IS NULL, 0, count)) AS fewest"))
        .groupBy(*keys)
        .agg(F.count_if(F.col("fewest") >= min_values).alias("n_supported"))
        .filter("n_supported = k + 1")
        .select(*keys)
    )


@grouped
def select_knots_by_group(
    cells: DataFrame,
    by: Sequence[str],
    knot_counts: Sequence[int],
    folds: int = NUM_FOLDS,
    min_interval_values: int = 4,
) -> DataFrame:
    """Compute ``cv_mse`` per group and knot count ``k``, with knots evenly spaced over its range.

    Small groups cannot support many knots, so a count is fitted only if every training set has at
    least ``min_interval_values`` distinct x in each interval. Groups without folds are not fitted.
    """
    keys = [*by, "k"]
    group_ranges = materialize(ranges(cells, by))
    cv_cells = attach_materialized(cells.filter("fold IS NOT NULL"), group_ranges, by)
    x_values = cv_cells.groupBy(*by, "lo", "hi", "x").agg(
        F.when(F.min("fold") == F.max("fold"), F.min("fold")).alias("only_fold")
    )
    supported = _filter_supported_designs(
        explode_values(x_values, "k", knot_counts), keys, min_interval_values
    )

    fitter = LeastSquares(keys, max_knots=max(knot_counts))
    sums = fitter.sums(explode_knot_counts(cv_cells, knot_counts), apart=["fold"])
    fits = fitter.solve(
        join_null_safe(sums, supported, keys, "semi"), make_cv_splits(range(folds))
    )
    scores = average_folds(get_held_out_errors(fits), keys, folds)
    report = join_null_safe(
        explode_values(group_ranges, "k", knot_counts), scores, keys
    )
    return mark_best(report.select(*keys, "cv_mse"), "cv_mse", ["k"], by)


def select_polynomial_degree(
    cells: DataFrame, degrees: Sequence[int], folds: int = NUM_FOLDS
) -> DataFrame:
    """Score each ``degree``; ``is_simplest`` flags the lowest within one SE of the best score."""
    design_cells = explode_values(with_range(cells), "degree", degrees).withColumn(
        "k", F.lit(0)
    )
    scores = cross_validate(
        LeastSquares(["degree"], max(degrees), 0), design_cells, folds
    )
    global_window = Window.partitionBy()
    threshold = F.max(F.when(F.col("is_best"), F.expr("cv_mse + cv_se"))).over(
        global_window
    )
    simplest_degree = F.min(F.when(F.col("is_close"), F.col("degree"))).over(
        global_window
    )
    return (
        mark_best(scores.drop("n_scored"), "cv_mse", ["degree"])
        .withColumn("is_close", F.col("cv_mse") <= threshold)
        .withColumn("is_simplest", F.col("degree").eqNullSafe(simplest_degree))
        .drop("is_close")
    )


def select_spec(
    cells: DataFrame, specs: DataFrame, folds: int = NUM_FOLDS
) -> DataFrame:
    """Score user-defined specs, given as rows of ``spec_id``, ``degree`` and a ``knots`` array.

    Knots are deduplicated and kept only if strictly inside the data range; ``n_knots`` counts those
    that remain. A spec with a degree outside 0 to ``MAX_SPEC_DEGREE`` gets a null score.
    """
    interior_knots = F.expr(
        "filter(nvl(knots, array()), knot -> knot > lo AND knot < hi)"
    )
    # Adding zero normalises -0.0 to 0.0 so that the two deduplicate.
    knots = F.sort_array(
        F.array_distinct(F.transform(interior_knots, lambda knot: knot + 0.0))
    )
    designs = attach(specs.select("spec_id", "degree", "knots"), ranges(cells))
    designs = designs.withColumn("knots", knots)

    valid_designs = designs.filter(F.col("degree").between(0, MAX_SPEC_DEGREE))
    fitter = LeastSquares(["spec_id"], MAX_SPEC_DEGREE)
    scores = cross_validate(fitter, attach(cells, valid_designs), folds)
    report = designs.join(scores, "spec_id", "left")
    report = report.select("spec_id", F.size("knots").alias("n_knots"), "cv_mse")
    return mark_best(report, "cv_mse", ["spec_id"])


def select_knots_by_leave_one_out(
    cells: DataFrame, knot_counts: Sequence[int]
) -> DataFrame:
    """Compute ``train_mse`` and ``loo_mse`` per count ``k`` of evenly spaced knots.

    No folds are needed. The leave-one-out residual is ``residual / (1 - leverage)``, so a single
    fit gives all the leave-one-out errors exactly.
    """
    fitter = LeastSquares(["k"], max_knots=max(knot_counts), leverage=True)
    fits = fitter.fit(
        explode_knot_counts(with_range(cells), knot_counts)
    ).materialized()
    predictions = fits.predict(explode_values(cells, "k", knot_counts))
    loo_mse = F.sum(
        F.try_divide(cell_squared_error(), (1 - F.col("own_weight")) ** 2)
    ) / F.sum("n")
    scores = (
        compute_leverage_curves(fits)
        .predict(predictions, "own_weight")
        .groupBy("k")
        .agg(F.when(F.max("own_weight") < _LEVERAGE_THRESHOLD, loo_mse).alias("error"))
    )
    report = (
        explode_values(cells.sparkSession.range(1), "k", knot_counts)
        .join(fits.table, "k", "left")
        .join(scores, "k", "left")
        .selectExpr("k", "train_mse", "IF(train_mse = 0, 0 * error, error) AS loo_mse")
    )
    return mark_best(report, "loo_mse", ["k"])


def make_local_fit_predict(
    degrees: Sequence[int], multipliers: Sequence[float] = (), method: Method = "exact"
) -> FitPredict:
    """Build a fit-predict function for local polynomial regression of each ``degree``.

    Each training set uses its own Silverman bandwidth. If ``multipliers`` are given, there is one
    candidate per ``multiplier`` of that bandwidth.
    """

    def fit_predict(
        training: DataFrame, points: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        bandwidth = silverman("x", "n")
        if multipliers:
            training = explode_values(training, "multiplier", multipliers)
            points = explode_values(points, "multiplier", multipliers)
            keys = [*keys, "multiplier"]
            bandwidth = bandwidth * F.col("multiplier")
        fits = with_local_fits(
            points, training, keys, max(degrees), bandwidth, method=method
        )
        return unpivot_degrees(fits, degrees)

    return fit_predict


def select_local_setting(
    cells: DataFrame,
    degrees: Sequence[int],
    multipliers: Sequence[float] = (),
    folds: int = NUM_FOLDS,
    method: Method = "exact",
) -> DataFrame:
    """Cross-validate the local regression candidates from ``make_local_fit_predict``.

    Observations with too few neighbours are skipped and excluded from ``n_scored``.
    """
    labels = ["degree", "multiplier"] if multipliers else ["degree"]
    fit_predict = make_local_fit_predict(degrees, multipliers, method)
    errors = fold_errors(cells, fit_predict, held_out=range(folds), labels=labels)
    return mark_best(
        average_folds(errors, labels, folds, skip_unscored=True), "cv_mse", labels
    )


def select_penalty(
    cells: DataFrame, exponents: Sequence[int], folds: int = NUM_FOLDS
) -> DataFrame:
    """Cross-validate penalised splines for each penalty ``10 ** log10_lambda``."""
    exponent_col = "log10_lambda"

    def fit_predict(
        training: DataFrame, points: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        candidates = explode_values(training, exponent_col, exponents)
        splines = fit_penalized_splines(
            candidates, F.pow(10.0, exponent_col), [*keys, exponent_col]
        )
        return splines.predict(explode_values(points, exponent_col, exponents))

    errors = fold_errors(
        cells, fit_predict, held_out=range(folds), labels=[exponent_col]
    )
    return mark_best(
        average_folds(errors, [exponent_col], folds), "cv_mse", [exponent_col]
    )
