"""Group documents into candidate blocks so that every pair of similar n-gram sets shares a block.

Documents with identical sets are deduplicated to one representative. Prefix filtering relies on
similar sets sharing several of their first n-grams in the order defined by ``shingles``. The sets
that contain such an n-gram, and whose sizes and remaining lengths allow a link, form a *block*. A
block is identified by its *hub*, the member that can match the largest set. Near-duplicates map to
the same hub through most of their n-grams, and each set has a few n-grams of *slack*, which let it
drop out of blocks it joined by chance. As a result, each text is shuffled to only a few blocks, and
candidate pairs are never enumerated.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkcurves.llm.arrays import list_sums, mix64, lengths_to_offsets, spans
from sparkcurves.llm.blocks import to_list_array, iter_row_blocks
from sparkcurves.llm.shingles import MIN_FREQUENT_CODE, ShingleOrder
from sparkcurves.operators.joins import lookup
from sparkcurves.workspace import materialize

# Together, these columns form the 128-bit digest used to detect identical sets.
DIGEST_COLUMNS = ["code_sum", "hash_sum"]

# Small sets count as this many n-grams, so bounding a part's weight also bounds its number of sets.
_MIN_SET_WEIGHT = 512
# Most sets in a chunk are linked through the hub, so chunks can be small.
_SETS_PER_CHUNK = 64
_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, code_sum long, hash_sum long, prefix array<long>"
)

Sizes = Column | np.ndarray


def build_set_profiles(
    docs: DataFrame, order: ShingleOrder, threshold: Fraction
) -> DataFrame:
    """Compute each row's ``n_shingles``, ``DIGEST_COLUMNS`` and ``prefix``.

    Any similar set must overlap the prefix.
    """
    return docs.mapInArrow(
        lambda batches: _profiles(batches, order, threshold), _PROFILE_SCHEMA
    )


def _prefix_slack(size: Sizes, threshold: Fraction) -> Sizes:
    """Return the number of prefix codes a set may ignore, before rounding down.

    Twice this number is always less than the overlap required for a link.
    """
    return (size * float(threshold) + 64) / 80


def _pair_prefix_slack(size: Sizes, threshold: Fraction) -> Sizes:
    """Return the combined slack of a set and its largest possible match.

    A prefix contains one more shared code than this.
    """
    return _prefix_slack(size, threshold) + _prefix_slack(
        size / float(threshold) + 1, threshold
    )


def _profiles(
    batches: Iterator[pa.RecordBatch], order: ShingleOrder, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for block in iter_row_blocks(batches, "text"):
        codes, offsets = order.sets(block["text"])
        sizes = np.diff(offsets)
        max_missed = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        lengths = np.minimum(
            max_missed + _pair_prefix_slack(sizes, threshold).astype(int) + 1, sizes
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "code_sum": list_sums(codes, offsets),
                "hash_sum": list_sums(mix64(codes).view(np.int64), offsets),
                "prefix": to_list_array(
                    codes[spans(offsets[:-1], lengths)], lengths_to_offsets(lengths)
                ),
            }
        )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy(*DIGEST_COLUMNS, F.col("n_shingles").alias("size")).agg(
        F.min("doc_id").alias("doc_id"), F.first("prefix").alias("prefix")
    )


def reach(n_missed: Column, threshold: Fraction) -> Column:
    """Return the maximum size of a match that lacks ``n_missed`` of this set's ``size`` codes."""
    scaled_overlap = (F.col("size") - n_missed) * (
        threshold.numerator + threshold.denominator
    )
    return F.call_function("div", scaled_overlap, F.lit(threshold.numerator)) - F.col(
        "size"
    )


def _build_postings(
    sets: DataFrame, threshold: Fraction, unmatched: Column
) -> DataFrame:
    """Explode each set into one row per prefix code.

    ``reach`` is the size of the set's largest possible match if this is one of the first codes they
    share. Such a match lacks all preceding codes except for the pair's slack, and at least those
    known to be ``unmatched``.
    """
    slack = F.floor(_pair_prefix_slack(F.col("size"), threshold))
    return (
        sets.withColumn("unmatched", unmatched)
        .select(
            "doc_id", "size", "unmatched", F.posexplode("prefix").alias("pos", "code")
        )
        .withColumn("missed", F.greatest(F.col("pos") - slack, "unmatched"))
        .withColumn("reach", reach(F.col("missed"), threshold))
        .select("code", "reach", "doc_id", "size")
    )


def _block_rare_codes(postings: DataFrame) -> DataFrame:
    """Sort each rare code's sets by size and merge overlapping size-to-reach ranges into blocks."""
    by_size = Window.partitionBy("code").orderBy("size", "doc_id")
    preceding = by_size.rowsBetween(Window.unboundedPreceding, -1)
    is_reachable = F.coalesce(
        F.max("reach").over(preceding) >= F.col("size"), F.lit(False)
    )
    return (
        postings.withColumns(
            {"reached": is_reachable, "next_size": F.lead("size").over(by_size)}
        )
        .filter("reached OR next_size <= reach")
        .withColumn("chain", F.count_if(~F.col("reached")).over(by_size))
        .withColumn("best", _select_hub().over(Window.partitionBy("code", "chain")))
        .selectExpr("best.doc_id AS hub", "doc_id", "size")
    )


def apply_length_filter(postings: DataFrame) -> DataFrame:
    """Keep rows whose ``size`` and ``reach`` allow a link within their ``code``, and add ``hub``.

    Uses only aggregations because a code may be skewed, occurring in any fraction of the corpus.
    """
    postings = materialize(postings)
    # The smaller set of a matching pair always has a reach of at least its own size.
    bounds = materialize(
        postings.filter("reach >= size")
        .groupBy("code")
        .agg(_select_hub().alias("best"), F.min("size").alias("smallest"))
        .selectExpr("code", "smallest", "best.reach AS largest", "best.doc_id AS hub")
    )
    return (
        lookup(postings, bounds, ["code"], "inner", salt=["doc_id"])
        .filter("size BETWEEN smallest AND largest AND reach >= smallest")
        .drop("smallest", "largest")
    )


def _select_hub() -> Column:
    return F.max(F.struct("reach", "doc_id"))


def set_weight() -> Column:
    """Return the weight that a set of this ``size`` contributes to a part."""
    return F.greatest("size", F.lit(_MIN_SET_WEIGHT))


def required_parts(weight: Column, n_sets: Column, shingles_per_part: int) -> Column:
    """Return the number of task-sized parts needed for sets with this total weight."""
    return F.least(F.ceil(weight / shingles_per_part), n_sets)


def _count_memberships(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """For each ``hub``, ``doc_id`` and ``size``, count the codes that map the set to that block."""
    member_cols = ["hub", "doc_id", "size"]
    is_frequent = F.col("code") >= MIN_FREQUENT_CODE
    postings = _build_postings(
        _deduplicate_sets(profiles), threshold, unmatched=F.lit(0)
    )
    rare = materialize(
        _block_rare_codes(postings.filter(~is_frequent)).groupBy(member_cols).count()
    )

    # Rare codes sort first. Those that map to no block give a lower bound on what any match lacks.
    with_frequent = profiles.filter(
        F.try_element_at("prefix", F.lit(-1)) >= MIN_FREQUENT_CODE
    )
    match_counts = rare.groupBy("doc_id").agg(F.sum("count").alias("n_matched"))
    sets = _deduplicate_sets(with_frequent).join(match_counts, "doc_id", "left")
    n_rare = F.array_size(F.filter("prefix", lambda code: code < MIN_FREQUENT_CODE))
    postings = _build_postings(
        sets, threshold, F.greatest(n_rare - F.zeroifnull("n_matched"), F.lit(0))
    )
    frequent = apply_length_filter(postings.filter(is_frequent)).select(
        *member_cols, F.lit(1).alias("count")
    )
    return rare.union(frequent).groupBy(member_cols).agg(F.sum("count").alias("count"))


def build_candidate_blocks(
    profiles: DataFrame, threshold: Fraction, shingles_per_part: int
) -> DataFrame:
    """Return each member's ``doc_id``, ``size`` and ``chunk``, with its block's ``hub`` and counts."""
    by_count = Window.partitionBy("doc_id", "size").orderBy("count", "hub")
    members = materialize(
        _count_memberships(profiles, threshold)
        .withColumn("codes_so_far", F.sum("count").over(by_count))
        .filter(F.col("codes_so_far") > _prefix_slack(F.col("size"), threshold))
        .select("hub", "doc_id", "size")
    )
    n_chunks = f"greatest(n_parts, ceil(n_sets / {_SETS_PER_CHUNK}))"
    n_parts = required_parts(F.sum(set_weight()), F.count("*"), shingles_per_part)
    blocks = materialize(
        members.groupBy("hub")
        .agg(n_parts.alias("n_parts"), F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
        .selectExpr("hub", "n_parts", f"{n_chunks} AS n_chunks")
    )
    assigned = lookup(members, blocks, ["hub"], "inner", salt=["doc_id"])
    return assigned.withColumn("chunk", F.expr("pmod(xxhash64(hub, doc_id), n_chunks)"))
