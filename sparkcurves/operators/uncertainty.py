"""Uncertainty estimates for fitted splines: classical standard errors and bootstrap bands."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.numeric import array_sum
from sparkcurves.numerics.draws import draw_poisson_counts
from sparkcurves.operators.designs import assign_pieces
from sparkcurves.operators.joins import attach
from sparkcurves.operators.least_squares import (
    LeastSquares,
    fit_spline,
    compute_leverage_curves,
    sufficient_stat_terms,
)
from sparkcurves.operators.observations import to_singleton_cells
from sparkcurves.operators.resampling import SEED

NUM_RESAMPLES = 200
COVERAGE = 0.95

_DEGREE = 3


def compute_standard_errors(observations: DataFrame, num_knots: int) -> DataFrame:
    """Fit a cubic spline and evaluate it on its grid, with standard errors.

    ``se_curve`` is for the fitted mean and ``se_new`` for a new observation. Both assume
    independent errors of constant variance, and are null without residual degrees of freedom.
    """
    fit = fit_spline(observations, num_knots, _DEGREE, leverage=True)
    residual_dof = F.col("n_train") - (num_knots + _DEGREE + 1)
    residual_variance = fit.table.select(
        F.try_divide(F.expr("train_mse * n_train"), residual_dof).alias("noise")
    )
    grid_predictions = compute_leverage_curves(fit).predict(fit.on_grid(), "own_weight")
    return attach(grid_predictions, residual_variance).selectExpr(
        "grid_no",
        "x",
        "fitted",
        "sqrt(noise * own_weight) AS se_curve",
        "sqrt(noise * (1 + own_weight)) AS se_new",
    )


def _compute_resample_sums(
    cells: DataFrame, num_pieces: int, num_resamples: int, seed: int
) -> DataFrame:
    """Compute the sufficient statistics (``sums``) for each ``resample`` and ``piece``.

    To avoid duplicating rows per resample, each task multiplies a batch's Poisson counts by its
    term matrix and emits one small partial aggregate.
    """
    terms = sufficient_stat_terms(_DEGREE)
    num_terms = len(terms)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_pieces, num_resamples, num_terms))
        for batch in batches:
            piece = batch["piece"].to_numpy()
            row_hashes = batch["ticket"].to_numpy()
            values = batch["terms"].flatten().to_numpy().reshape(-1, num_terms)
            for piece_index in np.unique(piece):
                mask = piece == piece_index
                counts = draw_poisson_counts(row_hashes[mask], num_resamples).astype(
                    float
                )
                totals[piece_index] += counts.T @ values[mask]
        piece, resample = np.indices(totals.shape[:2]).reshape(2, -1)
        sums = totals.reshape(-1, num_terms).tolist()
        yield pa.record_batch({"resample": resample, "piece": piece, "sums": sums})

    terms_df = cells.withColumn("r", F.expr("y - mean_y")).select(
        "piece",
        F.xxhash64(F.lit(seed), "id").alias("ticket"),
        F.array(*terms).alias("terms"),
    )
    return (
        terms_df.mapInArrow(
            aggregate_partition, "resample bigint, piece bigint, sums array<double>"
        )
        .groupBy("resample", "piece")
        .agg(array_sum("sums", num_terms).alias("sums"))
    )


def compute_bootstrap_band(
    observations: DataFrame,
    num_knots: int,
    num_resamples: int = NUM_RESAMPLES,
    coverage: float = COVERAGE,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate a cubic spline on its grid, with a bootstrap standard deviation and percentile band.

    Uses the Poisson bootstrap: each observation gets a Poisson(1) count per resample, which samples
    with replacement without coordination between tasks. Refits that are not unique are skipped.
    """
    fit = fit_spline(observations, num_knots, _DEGREE)
    # A resample's x values are a subset of the data's, so its fit is unique only if this one is.
    design = fit.table.filter("coefficients IS NOT NULL").select(
        "degree", "lo", "hi", "mean_y", "k"
    )
    cells = assign_pieces(attach(to_singleton_cells(observations), design))
    resample_sums = attach(
        _compute_resample_sums(cells, num_knots + 1, num_resamples, seed), design
    )
    refits = LeastSquares(["resample"], _DEGREE, num_knots).solve(
        resample_sums.filter("lo IS NOT NULL")
    )

    tail_prob = (1 - coverage) / 2
    bootstrap_stats = (
        refits.on_grid()
        .groupBy("grid_no")
        .agg(
            F.stddev_samp("fitted").alias("boot_sd"),
            F.percentile("fitted", tail_prob).alias("band_lo"),
            F.percentile("fitted", 1 - tail_prob).alias("band_hi"),
        )
    )
    return fit.on_grid().join(F.broadcast(bootstrap_stats), "grid_no", "left")
