"""Optimize the knot positions of a cubic spline with a small number of knots.

The search evaluates many knot sets but reads the data only once. Spark aggregates the data over a
fine mesh of candidate positions, and the sums for any subset of that mesh are derived exactly from
those aggregates.
"""

import math
from collections.abc import Sequence
from functools import cache, partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcurves.numerics.normal_equations import ROWS, WEIGHT, SplineFit, merge_pieces
from sparkcurves.operators.designs import assign_pieces, with_range
from sparkcurves.operators.keys import grouped
from sparkcurves.operators.least_squares import piece_sums
from sparkcurves.operators.tasks import solve_rows

# The gap that free knots must exceed, and the search step sizes, as fractions of the range.
MIN_KNOT_GAP = 0.05
_STEP_SIZES = (0.1, 0.05, 0.02, 0.01, 0.005)


def _optimize_knots(parts: np.ndarray, steps: int, count: int) -> tuple:
    """Run a pattern search from even spacing, shifting runs of adjacent knots to lower the MSE."""
    mesh = np.arange(steps + 1) / steps
    sums = np.zeros((steps, parts.shape[1] - 1))
    sums[parts[:, 0].astype(int)] = parts[:, 1:]

    @cache
    def compute_mse(break_indices: tuple[int, ...]) -> float:
        merged = merge_pieces(mesh, sums, np.array(break_indices))
        fit = SplineFit(mesh[list(break_indices)], 3, merged)
        return float(fit.squared_error(merged) / sums[:, WEIGHT].sum())

    def get_neighbours(
        break_indices: tuple[int, ...], distance: int
    ) -> list[tuple[int, ...]]:
        candidates = [
            tuple(
                position + shift * (start <= i < stop)
                for i, position in enumerate(break_indices)
            )
            for start, stop in combinations(range(1, count + 2), 2)
            for shift in (-distance, distance)
        ]
        return [
            candidate
            for candidate in candidates
            if np.diff(candidate).min() > MIN_KNOT_GAP * steps + 0.5
        ]

    evenly_spaced = best = tuple(range(0, steps + 1, steps // (count + 1)))
    previous_best = None
    while best != previous_best:
        previous_best = best
        for step_size in _STEP_SIZES:
            best_neighbour = min(
                get_neighbours(best, round(step_size * steps)),
                key=compute_mse,
                default=best,
            )
            if compute_mse(best_neighbour) < compute_mse(best) * (1 - 1e-7):
                best = best_neighbour
    return mesh[list(best[1:-1])], compute_mse(best), compute_mse(evenly_spaced)


@grouped
def learn_knots(cells: DataFrame, count: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """Learn ``count`` knot positions for each group.

    Returns the ``knots``, ``n``, ``train_mse`` and, for evenly spaced knots, ``even_mse``. The
    result is a local optimum: no valid move of a knot by any of the step sizes, which include 1% of
    the range, reduces the error further. Groups with fewer cells than the spline has coefficients
    are omitted.
    """
    steps = math.lcm(round(1 / min(_STEP_SIZES)), count + 1)
    cells_with_piece = assign_pieces(
        with_range(cells, by).withColumn("k", F.lit(steps - 1))
    )
    mesh_sums = (
        piece_sums(cells_with_piece, [*by, "lo", "hi"])
        .groupBy(*by, "lo", "hi")
        .agg(
            F.collect_list(F.concat(F.array("piece"), "sums")).alias("parts"),
            F.sum(F.get("sums", ROWS)).alias("n_cells"),
            F.sum(F.get("sums", WEIGHT)).cast("bigint").alias("n"),
        )
        .filter(F.col("n_cells") >= count + 4)
    )
    output_schema = "shares array<double>, train_mse double, even_mse double"
    solutions = solve_rows(
        mesh_sums,
        partial(_optimize_knots, steps=steps, count=count),
        ["parts"],
        output_schema,
    )
    knots = F.expr("transform(shares, share -> lo + share * (hi - lo)) AS knots")
    return solutions.select(*by, knots, "n", "train_mse", "even_mse")
