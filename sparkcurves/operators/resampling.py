"""Reproducible random orderings, train/test splits and cross-validation folds with exact sizes.

Rows are ordered by a seeded hash of their ``id``. Unlike ``rand(seed)``, the hash does not depend
on partitioning, so the order is stable across task retries, clusters and file layouts.

A split or fold assignment needs only the few hash values at its boundaries. Once those are known,
each row is labelled within its partition, without sorting or shuffling the observations.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkcurves.errors import ColumnError, NotEnoughDataError
from sparkcurves.functions.columns import quoted
from sparkcurves.operators.cuts import (
    SplitBoundaries,
    SeededShuffle,
    SummarizeFn,
    find_split_boundaries,
    shuffle_hash,
)
from sparkcurves.operators.joins import attach, explode_values
from sparkcurves.operators.keys import grouped
from sparkcurves.operators.ordering import sum_preceding, with_position
from sparkcurves.workspace import materialize, get_shuffle_partitions, spread

# Default experiment settings: random seed, training fraction and number of folds.
SEED = 26
TRAIN_FRACTION = 0.9
NUM_FOLDS = 10

# Fold label for test rows, which are never used for training.
TEST_FOLD = -1

# Approximate maximum number of rows aggregated per task, counting each row once per repetition.
MAX_SUMMARIZED_ROWS = 1_000_000

# Approximate number of rows per input split in a scan.
_ROWS_PER_SPLIT = 1_000_000
_BUCKET_DIGITS = 2


def compute_training_size(size: int, train_fraction: float = TRAIN_FRACTION) -> int:
    """Return ``size * train_fraction``, rounded down without floating-point error."""
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"the training share must lie between 0 and 1, not {train_fraction}"
        )
    return math.floor(size * Fraction(str(train_fraction)))


def fold_starts(size: int, folds: int = NUM_FOLDS) -> list[int]:
    """Return the start offsets of folds 1, 2, ...; sizes differ by at most one, larger first."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    if size < folds:
        raise NotEnoughDataError(
            f"{folds}-fold cross-validation needs at least {folds} usable rows to train on, "
            f"found {size}"
        )
    base_size, remainder = divmod(size, folds)
    return [fold * base_size + min(fold, remainder) for fold in range(1, folds)]


def _count_rows(observations: DataFrame) -> int:
    size, n_with_id = observations.agg(F.count("*"), F.count("id")).first()
    if n_with_id < size:
        raise ColumnError(
            f"a shuffle needs an id in every row, but {size - n_with_id} rows have none"
        )
    return size


def find_single_shuffle_boundaries(
    observations: DataFrame,
    purpose: str,
    get_starts: Callable[[int], Sequence[int]],
    seed: int = SEED,
    summarize: SummarizeFn | None = None,
) -> SplitBoundaries:
    """Find the bucket boundaries used by ``with_shuffle_buckets``."""
    size = _count_rows(observations)
    rows = observations.withColumn("rep", F.lit(0))
    return find_split_boundaries(
        rows, [SeededShuffle(purpose, seed, size, get_starts(size))], summarize
    )


def with_shuffle_buckets(
    observations: DataFrame,
    purpose: str,
    get_starts: Callable[[int], Sequence[int]],
    seed: int = SEED,
) -> DataFrame:
    """Split the seeded order into contiguous buckets and add the index as column ``purpose``.

    ``get_starts`` maps the row count to the ascending start offsets of buckets 1, 2, and so on.
    """
    return (
        find_single_shuffle_boundaries(observations, purpose, get_starts, seed)
        .numbered_rows()
        .drop("rep")
    )


def _label_split(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "split", F.when(F.col("split") == 0, "train").otherwise("test")
    )


def with_split(
    observations: DataFrame, seed: int = SEED, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split``: 'train' for the first ``train_fraction`` of the seeded order, else 'test'.

    The number of training rows is rounded down.
    """
    bucketed = with_shuffle_buckets(
        observations,
        "split",
        lambda size: [compute_training_size(size, train_fraction)],
        seed,
    )
    return _label_split(bucketed)


def with_folds(
    observations: DataFrame, seed: int = SEED, folds: int = NUM_FOLDS
) -> DataFrame:
    """Add a zero-based ``fold`` column that assigns all rows to folds of near-equal size."""
    return with_shuffle_buckets(
        observations, "fold", lambda size: fold_starts(size, folds), seed
    )


def with_split_and_folds(
    observations: DataFrame,
    reps: Sequence[int] = (0,),
    seed: int = SEED,
    folds: int = NUM_FOLDS,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Replicate the rows per ``rep``, seeded with ``seed + rep``, and add ``split`` and ``fold``.

    Test rows get ``TEST_FOLD``, and training rows are assigned to zero-based folds. A single pass
    finds the split and fold boundaries for all repetitions.
    """
    boundaries = find_split_and_fold_boundaries(
        observations, reps, seed, folds, train_fraction
    )
    return label_split_and_fold(boundaries.numbered_rows())


def find_split_and_fold_boundaries(
    observations: DataFrame,
    reps: Sequence[int],
    seed: int,
    folds: int,
    train_fraction: float,
    summarize: SummarizeFn | None = None,
    summary_keys: Sequence[str] = (),
) -> SplitBoundaries:
    """Find the boundaries used by ``with_split_and_folds``.

    ``summary_keys`` are the observation columns that ``summarize`` also groups by.
    """
    size = _count_rows(observations)
    n_train = compute_training_size(size, train_fraction)
    shuffles = [
        SeededShuffle("split", seed, size, [n_train]),
        SeededShuffle("fold", seed, n_train, fold_starts(n_train, folds)),
    ]
    n_cores = observations.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(size * len(reps) / (n_cores * MAX_SUMMARIZED_ROWS))
    if len(reps) > 1 and summary_keys and tasks_per_core > 1:
        # A task holds every partial aggregate it updates. Range partitioning keeps these few and
        # avoids duplicating them across tasks. Including the id lets a hot key span several tasks.
        observations = observations.repartitionByRange(
            tasks_per_core * n_cores, *summary_keys, "id"
        )
    elif len(reps) > 1 and size < n_cores * _ROWS_PER_SPLIT:
        # Repartition to use idle cores: hashing a row for many repetitions costs more than moving it.
        observations = spread(observations, "id")
    return find_split_boundaries(
        explode_values(observations, "rep", reps), shuffles, summarize
    )


def label_split_and_fold(bucketed: DataFrame) -> DataFrame:
    """Map bucket indices from ``find_split_and_fold_boundaries`` to ``split``/``fold`` labels."""
    fold = F.when(F.col("split") == 0, F.col("fold")).otherwise(TEST_FOLD)
    return _label_split(bucketed.withColumn("fold", fold))


def _rank_by_hash(
    hashed: DataFrame, by: Sequence[str], common_prefix_len: int = 0
) -> DataFrame:
    # A longer hash prefix splits any group evenly; use enough digits for at least 8 slices per task.
    prefix_len = common_prefix_len + math.ceil(
        math.log(8 * get_shuffle_partitions(hashed.sparkSession), 16)
    )
    return with_position(
        hashed, ["digest", "id"], by, slices=F.substring("digest", 1, prefix_len)
    )


@grouped
def with_shuffle_position(
    observations: DataFrame,
    purpose: str = "split",
    seed: int = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``pos``, each row's position in its group's seeded order, and the group's ``size``."""
    hashed = observations.withColumn("digest", shuffle_hash(purpose, F.lit(seed)))
    return _rank_by_hash(hashed, by).drop("digest")


def _fold_for_position(position: Column, size: Column, folds: int) -> Column:
    """Return a position's fold, consistent with ``fold_starts``, or null if ``size < folds``."""
    base_size = F.floor(size / folds)
    remainder = size % folds
    return (
        F.when(size < folds, None)
        .when(
            position < remainder * (base_size + 1), F.floor(position / (base_size + 1))
        )
        .otherwise(F.floor((position - remainder) / base_size))
        .cast("int")
    )


@grouped
def with_group_folds(
    observations: DataFrame, by: Sequence[str], seed: int = SEED, folds: int = NUM_FOLDS
) -> DataFrame:
    """Add ``fold``, assigned separately within each group; null for groups with too few rows.

    Each group's rows are bucketed by hash prefix and counted. Most buckets fall within one fold,
    so only the rows in buckets that span a fold boundary are ranked.
    """
    keys = [*by, "bucket"]
    group_window = Window.partitionBy(*by)
    hashed = observations.withColumn("digest", shuffle_hash("fold", F.lit(seed)))
    hashed = hashed.withColumn("bucket", F.substring("digest", 1, _BUCKET_DIGITS))
    start = F.col("bucket_start")
    size = F.col("group_size")
    buckets = (
        hashed.groupBy(*keys)
        .count()
        .withColumn(
            "bucket_start", sum_preceding("count", group_window.orderBy("bucket"))
        )
        .withColumn("group_size", F.sum("count").over(group_window))
        .withColumn("fold", _fold_for_position(start, size, folds))
        .withColumn(
            "last_fold", _fold_for_position(start + F.col("count") - 1, size, folds)
        )
    )
    joined = attach(hashed, buckets.drop("count"), keys)
    ranked = _rank_by_hash(
        materialize(joined.filter("fold != last_fold")), keys, _BUCKET_DIGITS
    )
    boundary_rows = ranked.withColumn(
        "fold", _fold_for_position(start + F.col("pos"), size, folds)
    )
    columns = [*map(quoted, observations.columns), "fold"]
    return (
        joined.filter("fold <=> last_fold")
        .select(columns)
        .unionByName(boundary_rows.select(columns))
    )
