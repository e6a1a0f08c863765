"""Learning curves and expanding-window backtests for least-squares models.

Each fit is centred and scaled using its own observations, and errors are summed from residuals,
so an outlier affects only the fits and scores that include it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.columns import alias_columns
from sparkcurves.functions.numeric import monomial, weighted_mean
from sparkcurves.operators.designs import ModelSpec, explode_models, ranges, with_range
from sparkcurves.operators.joins import attach
from sparkcurves.operators.keys import GroupKeys
from sparkcurves.operators.least_squares import LeastSquares
from sparkcurves.operators.observations import to_cells
from sparkcurves.operators.ordering import running_totals
from sparkcurves.operators.resampling import (
    SEED,
    compute_training_size,
    with_shuffle_buckets,
)
from sparkcurves.operators.scoring import cell_squared_error
from sparkcurves.workspace import materialize

# Fit a quadratic in u from the sums s<j> = sum(u^j) and t<j> = sum(y u^j), using the basis
# 1, u - m1 and u^2 - m2 - tilt * (u - m1), which is orthogonal over the training rows.
_QUADRATIC_FIT_EXPRS = (
    "try_divide(s1, s0) AS m1",
    "try_divide(s2, s0) AS m2",
    "s2 - m1 * s1 AS spread",
    "try_divide(s3 - m1 * s2, spread) AS tilt",
    "try_divide(t0, s0) AS level",
    "try_divide(t1 - m1 * t0, spread) AS slope",
    "try_divide(t2 - m2 * t0 - tilt * slope * spread, s4 - m2 * s2 - tilt * tilt * spread) AS bend",
)
_QUADRATIC_PREDICTION_EXPR = (
    "level + slope * (u - m1) + bend * (u * u - m2 - tilt * (u - m1))"
)


def compute_errors_by_training_size(
    observations: DataFrame,
    models: Sequence[ModelSpec],
    percents: Sequence[int],
    seed: int = SEED,
) -> DataFrame:
    """Fit each model on the first ``pct`` percent of the training split and score it.

    The training sets are nested, so the observations are aggregated once into cells per increment.
    All fits use the knots of the full training split and the same test set.
    """
    pct_steps = sorted({*percents, 100})

    def get_bucket_boundaries(num_rows: int) -> list[int]:
        return [pct * compute_training_size(num_rows) // 100 for pct in pct_steps]

    cells = to_cells(
        with_shuffle_buckets(observations, "split", get_bucket_boundaries, seed),
        ["split"],
    )
    cells = materialize(cells.select("split", "x", "n", "y", "ss"))
    is_test = F.col("split") == len(pct_steps)
    cells_by_pct = (
        cells.select("*", F.posexplode(F.lit(pct_steps)).alias("last_split", "pct"))
        .filter(
            F.col("pct").isin(*percents) & (is_test | F.expr("split <= last_split"))
        )
        .withColumn("is_test", is_test)
    )

    full_range = ranges(cells.filter(~is_test)).selectExpr(
        "lo AS all_lo", "hi AS all_hi"
    )
    training = attach(
        with_range(cells_by_pct.filter("NOT is_test"), ["pct"]), full_range
    )
    bounds = {
        bound: F.expr(f"IF(k = 0, {bound}, all_{bound})") for bound in ("lo", "hi")
    }
    design_cells = explode_models(training, models).withColumns(bounds)
    curves = LeastSquares.of_models(models, ["pct"]).fit(design_cells).materialized()
    metrics = {
        "n_train": F.expr("sum(IF(is_test, 0, n))"),
        "train_mse": _conditional_mse(~F.col("is_test")),
        "test_mse": _conditional_mse(F.col("is_test")),
    }
    predictions = curves.predict(explode_models(cells_by_pct, models))
    return predictions.groupBy("pct", "model").agg(*alias_columns(metrics))


def _conditional_mse(condition: Column) -> Column:
    """Return an aggregate expression for the MSE of the predicted cells matching ``condition``."""
    return F.sum(F.when(condition, cell_squared_error())) / F.sum(
        F.when(condition, F.col("n"))
    )


def backtest(observations: DataFrame, period_col: str) -> DataFrame:
    """Score each period in ``period_col`` with a quadratic fitted on all earlier periods.

    Training sums are running totals of the per-period sums, so each row is joined only to its own
    period. The sums are centred on the mean x of the first period, which is part of every training
    set.
    """
    keys = GroupKeys([period_col])
    return keys.reveal(_run_backtest(keys.hide(observations), *keys.hidden))


def _run_backtest(observations: DataFrame, period_col: str) -> DataFrame:
    cells = materialize(
        to_cells(observations, [period_col]).select(period_col, "x", "n", "y", "ss")
    )
    means = cells.groupBy(period_col).agg(weighted_mean("x", "n").alias("origin"))
    centred = attach(cells, means.orderBy(period_col).limit(1).drop(period_col))
    centred = centred.withColumn("u", F.expr("x - origin"))

    sums = {f"s{j}": F.sum(monomial(n=1, u=j)) for j in range(5)}
    sums |= {f"t{j}": F.sum(monomial(n=1, y=1, u=j)) for j in range(3)}
    first_seen = cells.groupBy("x").agg(F.min(period_col).alias(period_col))
    new_x_counts = first_seen.groupBy(period_col).agg(F.count("*").alias("n_values"))
    period_sums = (
        centred.groupBy(period_col)
        .agg(*alias_columns(sums))
        .join(new_x_counts, period_col, "left")
    )
    sum_cols = [*sums, "n_values"]
    training_sums = running_totals(period_sums, [period_col], sum_cols).select(
        period_col, *[F.col(f"{name}_before").alias(name) for name in sum_cols]
    )
    return (
        attach(
            centred, training_sums.selectExpr("*", *_QUADRATIC_FIT_EXPRS), [period_col]
        )
        .withColumn(
            "fitted", F.expr(f"IF(n_values >= 3, {_QUADRATIC_PREDICTION_EXPR}, NULL)")
        )
        .groupBy(period_col, F.col("s0").alias("n_train"))
        .agg(
            F.sum("n").alias("n_test"), _conditional_mse(F.lit(True)).alias("test_mse")
        )
    )
