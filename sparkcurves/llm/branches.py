"""Plan the comparisons still needed in large blocks after the initial links have been found.

Members of a block's largest component (by weight) need not be compared with each other again. The
remaining members, the *probes*, are compared against the whole block, which takes linear time as
long as they fit in one part. Pages generated from one template violate this: they share many
n-grams but have few links, so nearly all of them are probes.

These *oversized* blocks are split by a distributed traversal of the top levels of the prefix tree.
A *branch* contains the sets whose first elements in common with a match could be that branch's
path. Each set is assigned to one child per possible next element, with all skipped elements
counting against the similarity threshold. Two similar sets therefore follow their common elements
into the same branch, and no link is lost. N-grams that occur in exactly the same sets, such as
those around one template slot, are collapsed into a single weighted *token* to limit the fan-out.

A branch is split only if that reduces the data shuffled to the join cells, so the data affects the
traversal depth but never the result.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkcurves.llm.blocks import to_list_array, iter_row_blocks
from sparkcurves.llm.candidates import (
    required_parts,
    reach,
    set_weight,
    apply_length_filter,
)
from sparkcurves.llm.components import connected_components
from sparkcurves.llm.shingles import ShingleOrder
from sparkcurves.operators.joins import attach, lookup, materialize_with_size
from sparkcurves.workspace import materialize, spread

_PLAN_COLUMNS = (
    "hub",
    "doc_id",
    "n_parts",
    "n_probe_parts",
    "root != main_root AS is_probe",
)
_IS_OVERSIZED = "n_probe_parts > 1"
# The first level only regroups the blocks. Allow it to cost more, since later levels recoup that.
_FIRST_LEVEL_BUDGET_FACTOR = 2


def plan_probes(
    members: DataFrame,
    texts: DataFrame,
    order: ShingleOrder,
    threshold: Fraction,
    shingles_per_part: int,
) -> DataFrame:
    """Assign members to blocks for the remaining comparisons.

    Any two similar members with different roots share a block in which at least one is a probe.

    Args:
        members: Materialized rows with a block's ``hub`` and a member's ``doc_id``, ``size`` and
            ``root``, which identifies its current connected component.
        texts: The ``doc_id`` and ``text`` of at least those members.
        order: Converts texts to shingle sets.
        threshold: Minimum similarity for a link.
        shingles_per_part: Number of n-grams that a task joins at once.

    Returns:
        Each member's ``doc_id`` and ``is_probe``, the ``hub`` identifying its block or branch, and
        the number of parts that block's members (``n_parts``) and probes (``n_probe_parts``) are
        split into.
    """
    assigned = _join_block_loads(
        members, _compute_block_loads(members, shingles_per_part)
    )
    plans, oversized = [assigned.filter(f"NOT {_IS_OVERSIZED}")], assigned.filter(
        _IS_OVERSIZED
    )
    if not oversized.isEmpty():
        sets = _sets(texts.join(oversized, "doc_id", "semi"), order)
        plans += _split_branches(
            _group_overlapping_blocks(oversized), sets, threshold, shingles_per_part
        )
    return materialize(
        reduce(DataFrame.union, (plan.selectExpr(*_PLAN_COLUMNS) for plan in plans))
    )


def _compute_block_loads(
    members: DataFrame, shingles_per_part: int, *group_cols: str
) -> DataFrame:
    """Compute the ``main_root``, part counts and shuffle ``cost`` of each block that has probes."""
    weight, n_sets = F.col("weight"), F.col("n_sets")
    probe_weight = weight - F.col("main.weight")
    n_probes = n_sets - F.col("main.n_sets")
    n_parts = required_parts(weight, n_sets, shingles_per_part)
    n_probe_parts = required_parts(probe_weight, n_probes, shingles_per_part)
    cost = weight.cast("double") * n_probe_parts + probe_weight.cast("double") * (
        n_parts - 1
    )
    return (
        members.groupBy(*group_cols, "hub", "root")
        .agg(F.sum(set_weight()).alias("weight"), F.count("*").alias("n_sets"))
        .groupBy(*group_cols, "hub")
        .agg(
            F.max(F.struct(weight, n_sets, "root")).alias("main"),
            F.sum(weight).alias("weight"),
            F.sum(n_sets).alias("n_sets"),
        )
        .filter(n_probes > 0)
        .withColumns({"n_parts": n_parts, "n_probe_parts": n_probe_parts, "cost": cost})
        .selectExpr(
            *group_cols,
            "hub",
            "main.root AS main_root",
            "n_parts",
            "n_probe_parts",
            "cost",
        )
    )


def _join_block_loads(members: DataFrame, loads: DataFrame) -> DataFrame:
    loads, n_bytes = materialize_with_size(loads)
    return materialize(
        lookup(members, loads, ["hub"], "inner", n_bytes=n_bytes, salt=["doc_id"])
    )


def _group_overlapping_blocks(oversized: DataFrame) -> DataFrame:
    """Give overlapping blocks a shared ``parent`` and ``budget``, so each set is traversed once."""
    components = connected_components(
        oversized.selectExpr("doc_id AS node", "hub AS component")
    )
    with_parent = lookup(
        oversized, components.toDF("hub", "parent"), ["hub"], salt=["doc_id"]
    )
    with_parent = with_parent.withColumn("parent", F.coalesce("parent", "hub"))
    blocks = with_parent.select("parent", "hub", "cost").distinct()
    budgets = blocks.groupBy("parent").agg(
        (F.sum("cost") * _FIRST_LEVEL_BUDGET_FACTOR).alias("budget")
    )
    return materialize(attach(with_parent, budgets, ["parent"], salt=["doc_id"]))


def _sets(texts: DataFrame, order: ShingleOrder) -> DataFrame:
    """Compute the shingle ``codes`` and ``size`` of each distinct row.

    ``member`` distinguishes different texts with the same ``doc_id``.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches, "text"):
            codes = to_list_array(*order.sets(block["text"]))
            yield block.drop_columns("text").append_column("codes", codes)

    keyed = (
        spread(texts, "doc_id")
        .distinct()
        .withColumn("member", F.xxhash64("doc_id", "text"))
    )
    sets = keyed.mapInArrow(
        shingle_batches, "doc_id long, member long, codes array<long>"
    )
    return materialize(sets.withColumn("size", F.array_size("codes").cast("long")))


def _build_token_paths(sets: DataFrame) -> DataFrame:
    """Return each member's tokens with their ``n_codes`` and the number of codes ``before`` them.

    Tokens are ordered rarest first, and codes unique to one set precede all tokens. Every set ends
    with the same sentinel token, which groups sets that have no further codes in common.
    """
    postings = sets.select("member", "size", F.explode("codes").alias("code"))
    token_aggs = F.count("*").alias("n_holders"), F.bit_xor("member").alias("token")
    tokens, n_bytes = materialize_with_size(
        postings.groupBy("code").agg(*token_aggs).filter("n_holders > 1")
    )
    by_frequency_desc = Window.partitionBy("member").orderBy(
        F.desc("n_holders"), "token"
    )
    return materialize(
        lookup(postings, tokens, ["code"], "inner", n_bytes=n_bytes, salt=["member"])
        .groupBy("member", "size", "n_holders", "token")
        .agg(F.count("*").alias("n_codes"))
        .withColumn("before", F.col("size") - F.sum("n_codes").over(by_frequency_desc))
        .select("member", "token", "n_codes", "before")
        .union(sets.selectExpr("member", "0L", "1L", "size"))
    )


def _split_branches(
    oversized: DataFrame, sets: DataFrame, threshold: Fraction, shingles_per_part: int
) -> Iterator[DataFrame]:
    """Yield, per level, the members of branches that are small enough or not worth splitting."""
    steps = _build_token_paths(sets)
    initial_state = sets.selectExpr(
        "doc_id", "member", "size", "0L AS passed", "0L AS matched"
    )
    frontier = (
        oversized.select("parent", "budget", "doc_id", "root")
        .distinct()
        .join(initial_state, "doc_id")
    )
    while not oversized.isEmpty():
        children = _expand_branches(frontier, steps, threshold)
        loads = materialize(
            _compute_block_loads(children, shingles_per_part, "parent", "budget")
        )
        totals = loads.groupBy("parent", "budget").agg(F.sum("cost").alias("total"))
        over_budget, n_bytes = materialize_with_size(
            totals.filter("total >= budget").select("parent")
        )
        yield lookup(
            oversized, over_budget, ["parent"], "semi", n_bytes=n_bytes, salt=["doc_id"]
        )

        loads = lookup(
            loads, over_budget, ["parent"], "anti", n_bytes=n_bytes, salt=["hub"]
        )
        assigned = _join_block_loads(children, loads.drop("parent", "budget"))
        should_split = F.expr(f"{_IS_OVERSIZED} AND passed <= size")
        yield assigned.filter(~should_split)
        parent_cols = {"parent": F.col("hub"), "budget": F.col("cost")}
        oversized = frontier = assigned.filter(should_split).withColumns(parent_cols)


def _expand_branches(
    frontier: DataFrame, steps: DataFrame, threshold: Fraction
) -> DataFrame:
    """Advance each member to every next token from which it can still meet the threshold.

    ``passed`` counts the codes a member has consumed, and ``matched`` counts those of them that are
    on its branch's path.
    """
    size = F.col("size")
    n_missed = F.expr("before - matched")
    expanded = (
        frontier.join(steps, "member")
        .filter("before >= passed")
        .filter((size - n_missed) * threshold.denominator >= size * threshold.numerator)
        .select(
            *("parent", "budget", "doc_id", "member", "size", "root"),
            F.xxhash64("parent", "token").alias("code"),
            reach(n_missed, threshold).alias("reach"),
            F.expr("before + n_codes AS passed"),
            F.expr("matched + n_codes AS matched"),
        )
    )
    return (
        apply_length_filter(expanded)
        .withColumn("hub", F.col("code"))
        .drop("code", "reach")
    )
