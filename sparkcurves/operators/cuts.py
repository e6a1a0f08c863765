"""Split hash-ordered rows at exact positions without a global sort.

Hashes are uniform, so the hash at position ``p`` of ``n`` lies within a few ``1 / sqrt(n)`` of the
fraction ``p / n``. A single aggregation keeps the hashes within that margin of a boundary and
buckets the ranges in between. Ranking the result, about ``5 * sqrt(n)`` hashes per boundary, gives
the exact boundaries. In the rare case that one falls outside its margin, the pass is retried with a
wider margin.

Each aggregated row belongs to exactly one split. Callers that only need per-split aggregates, such
as cells per fold, can compute them in the same pass and avoid rescanning or rehashing the rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sparkcurves.functions.columns import typed_literal
from sparkcurves.operators.ordering import running_totals, sum_preceding

# In units of 1 / sqrt(n). By Hoeffding's bound, fewer than 1 in 100,000 boundaries fall outside it.
SEARCH_MARGIN = 2.5
# Maximum number of hashes ranked in a single task. Larger inputs are ranked in slices.
MAX_WINDOW_HASHES = 500_000

_HASH_DIGITS = 32
_BOUND_DIGITS = 13
_HASH_UPPER_BOUND = "g"

# Aggregates rows by the given keys (or finer ones) into materialized summaries with a count ``n``.
SummarizeFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def shuffle_hash(purpose: str, seed: Column) -> Column:
    """Return the sort key of a seeded shuffle: the lower-case hex MD5 of ``purpose|seed|id``."""
    return F.md5(
        F.concat(F.lit(f"{purpose}|"), seed.cast("string"), F.expr("'|' || string(id)"))
    )


def _get_hash_bound(fraction: float) -> str:
    """Return a short prefix that sorts above the given fraction of all possible hashes."""
    if fraction >= 1:
        return _HASH_UPPER_BOUND
    return f"{int(max(fraction, 0) * 16**_BOUND_DIGITS):0{_BOUND_DIGITS}x}"


@dataclass(frozen=True)
class SeededShuffle:
    """A seeded permutation of ``size`` rows, with the ascending start positions of splits 1, 2, ...

    Each repetition has its own permutation, seeded with ``seed + rep``.
    """

    purpose: str
    seed: int
    size: int
    starts: Sequence[int]

    @property
    def cuts(self) -> list[int]:
        """Split start positions that are less than the row count."""
        return [start for start in self.starts if start < self.size]

    def digest(self) -> Column:
        """Return the hash that orders each row within its repetition."""
        return shuffle_hash(self.purpose, F.expr("bigint(rep)") + self.seed)

    def coarsened(self, margin: float) -> Column:
        """Return the full hash near a boundary, otherwise a short, order-preserving bucket key."""
        hash_col = self.purpose
        branches = []
        bucket_key = ""
        for cut in self.cuts:
            expected = cut / self.size
            tolerance = margin / math.sqrt(self.size)
            branches.append(
                f"WHEN {hash_col} < '{_get_hash_bound(expected - tolerance)}' THEN '{bucket_key}'"
            )
            bucket_key = _get_hash_bound(expected + tolerance)
            branches.append(f"WHEN {hash_col} < '{bucket_key}' THEN {hash_col}")
        return (
            F.expr(f"CASE {' '.join(branches)} ELSE '{bucket_key}' END")
            if branches
            else F.lit("")
        )


def _with_hash_rank(counts: DataFrame, hash_col: str, in_slices: bool) -> DataFrame:
    """Add ``n_before``, the number of preceding rows in the repetition, ordered by ``hash_col``."""
    if in_slices:
        return running_totals(counts, [hash_col], ["n"], ["rep"]).drop("n_total")
    return counts.withColumn(
        "n_before", sum_preceding("n", Window.partitionBy("rep").orderBy(hash_col))
    )


def _find_boundary_candidates(
    counts: DataFrame, shuffles: Sequence[SeededShuffle], margin: float
) -> list[Row]:
    """Collect the bucketed hashes at the boundaries, at most one row per boundary and ``rep``.

    For each shuffle, a row has its hash and the positions ``<purpose>_from`` to ``<purpose>_to``.
    """
    expected_hashes = sum(
        2 * margin * math.sqrt(shuffle.size) * len(shuffle.cuts) for shuffle in shuffles
    )

    predicates = []
    for shuffle in shuffles:
        hash_col = shuffle.purpose
        ranked = _with_hash_rank(
            counts, hash_col, in_slices=expected_hashes > MAX_WINDOW_HASHES
        )
        # Only split 0 takes part in the next shuffle, so zero the counts of all other rows.
        counts = ranked.withColumns(
            {
                f"{hash_col}_from": F.col("n_before"),
                f"{hash_col}_to": F.expr("n_before + n - 1"),
                "n": F.expr(f"IF(n_before + n <= {shuffle.starts[0]}, n, 0)"),
            }
        ).drop("n_before")
        predicates += [
            f"{cut} BETWEEN {hash_col}_from AND {hash_col}_to" for cut in shuffle.cuts
        ]
    return counts.filter(" OR ".join(predicates) or "false").collect()


def _with_shuffle_hashes(df: DataFrame, shuffles: Sequence[SeededShuffle]) -> DataFrame:
    return df.withColumns({shuffle.purpose: shuffle.digest() for shuffle in shuffles})


@dataclass(frozen=True)
class SplitBoundaries:
    """Exact split boundaries. ``firsts`` maps ``(purpose, rep, cut)`` to the split's first hash.

    Split indices are returned in one column per shuffle. Each shuffle after the first applies only
    to split 0 of the previous shuffle, and its column is meaningless for all other rows.
    """

    rows: DataFrame
    summaries: DataFrame
    shuffles: Sequence[SeededShuffle]
    firsts: Mapping[tuple[str, int, int], str]

    def numbered_rows(self) -> DataFrame:
        """Return the rows with their split indices. This recomputes the hashes."""
        return self._numbered(_with_shuffle_hashes(self.rows, self.shuffles))

    def numbered_summaries(self) -> DataFrame:
        """Return the summaries with their split indices. Each split has multiple summary rows."""
        return self._numbered(self.summaries)

    def _numbered(self, hashed_df: DataFrame) -> DataFrame:
        reps = range(max((rep for _, rep, _ in self.firsts), default=0) + 1)
        for shuffle in self.shuffles:
            hash_col, cuts = shuffle.purpose, shuffle.cuts
            hashes_by_rep = [
                [self.firsts.get((hash_col, rep, cut)) for cut in cuts] for rep in reps
            ]
            indicators = [
                f"IF({hash_col} >= get(_firsts, {i}), 1, 0)" for i in range(len(cuts))
            ]
            hashed_df = (
                hashed_df.withColumn(
                    "_firsts",
                    F.get(typed_literal(hashes_by_rep, "array<array<string>>"), "rep"),
                )
                .withColumn(hash_col, F.expr(" + ".join(indicators) or "0"))
                .drop("_firsts")
            )
        return hashed_df


def find_split_boundaries(
    df: DataFrame,
    shuffles: Sequence[SeededShuffle],
    summarize: SummarizeFn | None = None,
) -> SplitBoundaries:
    """Find exact boundaries for rows with ``id`` and ``rep``; ``summarize`` runs in the same pass."""
    hashed_df, margin = _with_shuffle_hashes(df, shuffles), SEARCH_MARGIN
    keys = ["rep", *[shuffle.purpose for shuffle in shuffles]]
    while True:
        bucketed_df = hashed_df.withColumns(
            {shuffle.purpose: shuffle.coarsened(margin) for shuffle in shuffles}
        )
        summaries = (
            summarize(bucketed_df, keys)
            if summarize
            else bucketed_df.selectExpr(*keys, "1 AS n")
        )
        counts = summaries.groupBy(*keys).agg(F.sum("n").alias("n"))
        boundary_hashes = {
            (shuffle.purpose, row.rep, cut): row[shuffle.purpose]
            for row in _find_boundary_candidates(counts, shuffles, margin)
            for shuffle in shuffles
            for cut in shuffle.cuts
            if row[f"{shuffle.purpose}_from"] <= cut <= row[f"{shuffle.purpose}_to"]
        }
        if all(
            len(hash_value) == _HASH_DIGITS for hash_value in boundary_hashes.values()
        ):
            return SplitBoundaries(df, summaries, shuffles, boundary_hashes)
        if margin > math.sqrt(shuffles[0].size):
            raise ValueError("rows without an id cannot be shuffled")
        margin *= 8
