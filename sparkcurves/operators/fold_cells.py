"""Aggregate observations into per-fold cells in the same pass that assigns the folds.

A row far from every split boundary in the random ordering has a known fold, so it is aggregated
into a cell immediately. Only the few rows near a boundary stay unaggregated until the exact
boundaries are known (see ``cuts``). Each row is therefore hashed once per random ordering, and the
folds are identical to those assigned by ``resampling``.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.kernel import population_stddev
from sparkcurves.functions.numeric import weighted_mean
from sparkcurves.operators.cuts import SplitBoundaries
from sparkcurves.operators.observations import to_cells
from sparkcurves.operators.resampling import (
    NUM_FOLDS,
    SEED,
    TRAIN_FRACTION,
    fold_starts,
    label_split_and_fold,
    find_single_shuffle_boundaries,
    find_split_and_fold_boundaries,
)
from sparkcurves.workspace import materialize


class ExperimentCells(NamedTuple):
    """Materialized ``cells`` per ``rep`` and ``fold``, with the fold boundaries in ``cuts``."""

    cells: DataFrame
    cuts: SplitBoundaries

    def rows(self) -> DataFrame:
        """Return the underlying observations, labelled as by ``with_split_and_folds``."""
        return label_split_and_fold(self.cuts.numbered_rows())


def build_fold_cells(
    observations: DataFrame, seed: int = SEED, folds: int = NUM_FOLDS
) -> DataFrame:
    """Return materialized cells for each ``fold`` that ``with_folds`` would assign."""
    starts_fn = partial(fold_starts, folds=folds)
    boundaries = find_single_shuffle_boundaries(
        observations, "fold", starts_fn, seed, _materialize_cells
    )
    return _roll_up_cells(boundaries.numbered_summaries(), ["fold"])


def build_experiment_cells(
    observations: DataFrame,
    reps: Sequence[int] = (0,),
    seed: int = SEED,
    folds: int = NUM_FOLDS,
    train_fraction: float = TRAIN_FRACTION,
) -> ExperimentCells:
    """Return cells for each ``rep`` and ``fold`` that ``with_split_and_folds`` would assign."""
    boundaries = find_split_and_fold_boundaries(
        observations, reps, seed, folds, train_fraction, _materialize_cells, ["x"]
    )
    labelled = label_split_and_fold(boundaries.numbered_summaries())
    return ExperimentCells(_roll_up_cells(labelled, ["rep", "fold"]), boundaries)


def _materialize_cells(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(to_cells(observations, keys))


def _roll_up_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained cells, matching ``to_cells`` applied to the underlying observations."""
    y_stddev = population_stddev("y", "n")
    return materialize(
        cells.groupBy(*keys, "x").agg(
            F.sum("n").alias("n"),
            weighted_mean("y", "n").alias("y"),
            (F.sum("ss") + F.sum("n") * y_stddev * y_stddev).alias("ss"),
            F.min("min_y").alias("min_y"),
            F.max("max_y").alias("max_y"),
            F.min("first_id").alias("first_id"),
            F.min_by("first_y", "first_id").alias("first_y"),
        )
    )
