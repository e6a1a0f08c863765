"""Exact smoothing splines for groups with too many distinct x values for a single task.

Each group is split into blocks by rank. Every block is condensed to a few equations in its two
endpoints, these are solved with a tree reduction over groups of consecutive blocks, and each block
is then solved independently.

Evaluating a candidate penalty needs only the upward pass of that tree (see ``numerics.digests``),
so the materialized blocks are not moved during the search. All groups are searched in parallel,
and each drops out once it has converged.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcurves.numerics.chain import LINK_SHAPE, Chain
from sparkcurves.numerics.digests import BlockSummary
from sparkcurves.numerics.penalty_search import PenaltySearch
from sparkcurves.numerics.smoother import (
    HALO_AFTER,
    HALO_BEFORE,
    SplineBlock,
    SmoothingRule,
)
from sparkcurves.operators.joins import join_null_safe, lookup
from sparkcurves.operators.ordering import with_position
from sparkcurves.operators.tasks import solve_rows
from sparkcurves.workspace import materialize, materialize_with_metrics, spread

# Maximum number of points, and of condensed blocks, handled by a single solve.
BLOCK_POINTS = 1024
BUNDLE_LINKS = 1024

SEGMENT_SCHEMA = (
    "breaks array<double>, coefficients array<array<double>>, penalty double"
)

# Per-group statistics required by ``SmoothingRule.begin``.
GROUP_STAT_COLUMNS = ("goal", "size", "width", "weight", "cubic_rss")

_SEARCH_SCHEMA = "log_penalty double, is_settled boolean, search array<double>"
# Upper bound on the size of the search state, as a multiple of the size of its group's statistics.
_SEARCH_BYTES_FACTOR = 3
_LINK_SCHEMA = "link array<double>"
_BLOCK_INPUT_COLUMNS = ("points", "owned", "log_penalty")


def collect_sorted_points(
    rows: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Collect a sorted ``points`` array per key. Each key must have a small number of points.

    The ``carry`` columns are passed through and must be functionally dependent on the keys.
    """
    points = F.sort_array(F.collect_list("point"))
    return spread(rows, *keys).groupBy(*keys, *carry).agg(points.alias("points"))


def to_curve_table(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert segments, which must include their group's ``mean_y``, to the ``Curves`` schema."""
    return segments.selectExpr(
        *keys,
        "3 AS degree",
        "breaks[0] AS lo",
        "element_at(breaks, -1) AS hi",
        "slice(breaks, 2, size(breaks) - 2) AS knots",
        "coefficients",
        "segment",
        "mean_y",
        "penalty",
    )


def _split_into_blocks(
    points: DataFrame, keys: Sequence[str], rule: SmoothingRule
) -> DataFrame:
    """Split each group's points into overlapping blocks by rank.

    Block ``b`` owns the pieces starting at ``b * BLOCK_POINTS`` and includes a halo of neighboring
    points.
    """
    pos = F.col("pos")
    max_block = F.floor((F.col("size") - 2 * rule.knotless) / BLOCK_POINTS)
    first_block = F.least(
        F.floor(F.greatest(pos - HALO_AFTER, F.lit(0)) / BLOCK_POINTS), max_block
    )
    last_block = F.least(F.floor((pos + HALO_BEFORE) / BLOCK_POINTS), max_block)
    ranked = with_position(points, ["x"], keys)
    replicated = ranked.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    owned_start = F.when(F.col("block") == 0, 0).otherwise(HALO_BEFORE)
    blocks = collect_sorted_points(replicated, [*keys, "block"])
    return blocks.withColumn("owned", F.array(owned_start, owned_start + BLOCK_POINTS))


def _build_block(
    rule: SmoothingRule, points: np.ndarray, owned: np.ndarray
) -> SplineBlock:
    factory = SplineBlock.of_points if rule.roughness else SplineBlock.of_sums
    return factory(rule, points, slice(*owned))


def _summarize_block(
    rule: SmoothingRule, points: np.ndarray, owned: np.ndarray, log_penalty: float
) -> tuple:
    return (_build_block(rule, points, owned).digest(log_penalty).flat(),)


def _condense_block(
    rule: SmoothingRule, points: np.ndarray, owned: np.ndarray, log_penalty: float
) -> tuple:
    return (Chain(_build_block(rule, points, owned).links(log_penalty)).link.ravel(),)


def _solve_block_segment(
    rule: SmoothingRule, points: np.ndarray, owned: np.ndarray, *known: np.ndarray
) -> tuple:
    return _build_block(rule, points, owned).segment(*known)


def _summarize_block_group(digests: np.ndarray) -> tuple:
    return (BlockSummary.from_rows(digests).joined().flat(),)


def _condense_block_group(links: np.ndarray) -> tuple:
    return (Chain(links.reshape(-1, *LINK_SHAPE)).link.ravel(),)


def _expand_block_group(links: np.ndarray, ends: np.ndarray | None = None) -> tuple:
    chain = Chain(links.reshape(-1, *LINK_SHAPE))
    estimates = chain.estimates(chain.free_ends() if ends is None else ends[:, None])
    return (estimates[..., 0].tolist(),)


def _search_to_row(search: PenaltySearch) -> tuple:
    return float(search.at), search.is_settled, search.flat()


def _init_search(rule: SmoothingRule, *figures: float) -> tuple:
    return _search_to_row(rule.begin(*figures))


def _advance_search(
    rule: SmoothingRule, search: np.ndarray, digests: np.ndarray
) -> tuple:
    return _search_to_row(
        rule.advance(
            PenaltySearch.from_row(search), BlockSummary.from_rows(digests).joined()
        )
    )


def _group_consecutive_blocks(
    blocks: DataFrame, keys: Sequence[str], column: str, *carry: str
) -> DataFrame:
    """Collect ``column`` from consecutive blocks, in order, to form the next level of the tree."""
    sorted_values = F.sort_array(F.collect_list("entry"))[column].alias(f"{column}s")
    return (
        blocks.withColumn("entry", F.struct("block", column))
        .groupBy(*keys, F.floor(F.col("block") / BUNDLE_LINKS).alias("block"))
        .agg(sorted_values, *[F.first(name).alias(name) for name in carry])
    )


def _try_penalties(
    work: DataFrame, keys: Sequence[str], count: int, rule: SmoothingRule
) -> DataFrame:
    """Run one penalty search iteration for groups of up to ``count`` blocks.

    Each block in ``work`` must include its group's current search state.
    """
    summary_schema = "digest array<double>"
    summaries = solve_rows(
        work, partial(_summarize_block, rule), _BLOCK_INPUT_COLUMNS, summary_schema
    )
    block_groups = _group_consecutive_blocks(
        summaries, keys, "digest", "search", "mean_y"
    )
    while (count := math.ceil(count / BUNDLE_LINKS)) > 1:
        summaries = solve_rows(
            block_groups, _summarize_block_group, ["digests"], summary_schema
        )
        block_groups = _group_consecutive_blocks(
            summaries, keys, "digest", "search", "mean_y"
        )
    advance = partial(_advance_search, rule)
    return solve_rows(
        block_groups.drop("block"), advance, ["search", "digests"], _SEARCH_SCHEMA
    )


def _solve_block_ends(links: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Solve for each block's ``ends`` from its ``link``, in chains of up to ``count`` blocks."""
    block_groups = _group_consecutive_blocks(links, keys, "link")
    input_columns = ["links"]
    if count > BUNDLE_LINKS:
        # Recurse, treating each block group as a single block of the parent chain.
        block_groups = materialize(block_groups)
        input_columns = ["links", "ends"]
        parent_links = solve_rows(
            block_groups, _condense_block_group, ["links"], _LINK_SCHEMA
        )
        parent_ends = _solve_block_ends(
            parent_links, keys, math.ceil(count / BUNDLE_LINKS)
        )
        block_groups = join_null_safe(block_groups, parent_ends, [*keys, "block"])
    return (
        solve_rows(
            block_groups,
            _expand_block_group,
            input_columns,
            "estimates array<array<double>>",
        )
        .select(*keys, "block", F.posexplode("estimates").alias("index", "ends"))
        .select(
            *keys,
            (F.col("block") * BUNDLE_LINKS + F.col("index")).alias("block"),
            "ends",
        )
    )


def fit_in_blocks(
    points: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    rule: SmoothingRule,
    max_group_size: int,
    n_bytes: int,
) -> DataFrame:
    """Fit each group blockwise and return one ``segment`` row per block.

    Each row includes the ``SEGMENT_SCHEMA`` columns and ``mean_y``.

    Args:
        points: Rows with a ``point`` of ``[x, weight, y]``. If the rule has no roughness penalty,
            the fit is plain least squares and each point is a breakpoint followed by the
            sufficient statistics of its piece.
        groups: Materialized groups to fit, with ``GROUP_STAT_COLUMNS`` and ``mean_y``.
        keys: Group key columns.
        rule: Defines the penalty term and how its strength is selected.
        max_group_size: Upper bound on the number of points in a group.
        n_bytes: Upper bound on the size of ``groups`` in bytes.
    """
    max_blocks = max_group_size // BLOCK_POINTS + 1
    join_on_keys = partial(
        lookup, by=keys, how="inner", n_bytes=n_bytes * _SEARCH_BYTES_FACTOR
    )
    blocks = materialize(
        _split_into_blocks(join_on_keys(points, groups.select(keys)), keys, rule)
    )

    init_search = partial(_init_search, rule)
    group_stats = groups.select(*keys, "mean_y", *GROUP_STAT_COLUMNS)
    searches = history = solve_rows(
        group_stats, init_search, GROUP_STAT_COLUMNS, _SEARCH_SCHEMA
    )
    is_active = ~F.col("is_settled")
    any_active = rule.statistic is not None
    while any_active:
        next_searches = _try_penalties(
            join_on_keys(blocks, searches.filter(is_active)), keys, max_blocks, rule
        )
        searches, any_active = materialize_with_metrics(next_searches, F.max(is_active))
        history = history.unionByName(searches)

    block_inputs = join_on_keys(
        blocks, history.filter(~is_active).select(*keys, "mean_y", "log_penalty")
    )
    links = solve_rows(
        block_inputs, partial(_condense_block, rule), _BLOCK_INPUT_COLUMNS, _LINK_SCHEMA
    )
    ends = _solve_block_ends(links, keys, max_blocks)
    block_inputs = spread(
        join_null_safe(block_inputs, ends, [*keys, "block"]), *keys, "block"
    )
    solve_segment = partial(_solve_block_segment, rule)
    input_columns = [*_BLOCK_INPUT_COLUMNS, "ends"]
    return solve_rows(
        block_inputs, solve_segment, input_columns, SEGMENT_SCHEMA
    ).withColumnRenamed("block", "segment")
