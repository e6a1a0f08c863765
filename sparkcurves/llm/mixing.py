"""Mix sources to target weights by sampling each document an integer number of times.

Weights are converted to a token target per source, entropy balancing turns the targets into a
sampling rate per document (see ``balancing``), and the rates are rounded to copy counts. Everything
is implemented with DataFrame expressions. The text is read once and never shuffled, and neither a
large source nor the list of sources has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.columns import ColumnOrName, quoted
from sparkcurves.functions.numeric import is_finite
from sparkcurves.llm.balancing import solve_tilts, tilted_rate
from sparkcurves.llm.blocks import text_or_empty
from sparkcurves.operators.joins import attach, join_null_safe
from sparkcurves.operators.ordering import running_totals
from sparkcurves.workspace import materialize

MAX_COPIES = 2
SEED = 26

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANDOM_RANGE = 2**52


def word_count(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(text_col), F.lit(_WORD_PATTERN))


def plan_mixture(
    docs_df: DataFrame,
    weights_df: DataFrame,
    size: ColumnOrName,
    volume: float = 1.0,
    max_copies: int = MAX_COPIES,
    doc_id: str = "doc_id",
    source: str = "source",
    prior: ColumnOrName | None = None,
    per_token: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Compute a copy count per document so that sources contribute in proportion to their weights.

    Each input row is treated as a document and produces one output row, including duplicates and
    rows with a null id. Rows with a null source form a single source. A document whose size or
    prior is null or not positive is never sampled. Documents are never truncated, so a source can
    miss its target by up to half its longest document, though usually by far less. The plan does
    not depend on row order or partitioning, and ties are broken by id. Other columns are ignored,
    and empty input produces empty output.

    Args:
        docs_df: The documents to sample from.
        weights_df: Rows of ``source`` and ``weight``. Weights for the same source are summed. A
            source without a positive, finite weight is not sampled.
        size: The column or expression giving a document's token count, such as ``word_count()``.
        volume: The mixture size as a multiple of the total corpus size.
        max_copies: The maximum number of copies per document. Any resulting shortfall in a source
            is redistributed to the others by weight, up to their capacity.
        doc_id: The document id column.
        source: The column of ``docs_df`` that the weights refer to.
        prior: The prior sampling rate to stay close to, such as one that increases with quality.
            Defaults to 1.
        per_token: Compute entropy over tokens, which preserves each source's length distribution.
            By default it is computed over documents, so long documents absorb most of the
            adjustment and most documents stay close to their prior.
        seed: The random seed for rounding. It affects the copy counts but not the rates.

    Returns:
        ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, and the
        document's ``rate``, integer ``copies``, and total tokens ``taken`` across those copies.
    """
    if not (0 <= volume < float("inf") and max_copies >= 1):
        raise ValueError(
            "the volume must be finite and not negative, and max_copies at least 1"
        )
    doc_sizes_df = docs_df.select(
        _as_quoted_column(doc_id).alias("doc_id"),
        _as_quoted_column(source).alias("source"),
        F.greatest(_as_quoted_column(size).cast("long"), F.lit(0)).alias("size"),
        _positive_or_zero(
            F.lit(1.0) if prior is None else _as_quoted_column(prior)
        ).alias("prior"),
    )
    doc_sizes_df = materialize(doc_sizes_df)
    tilt_scale = F.lit(1) if per_token else F.col("size")
    strata_df = materialize(
        doc_sizes_df.groupBy("source", "size", "prior").agg(F.count("*").alias("n"))
    )
    is_eligible = F.expr("size > 0 AND prior > 0")
    totals_df = strata_df.groupBy("source").agg(
        F.expr("sum(n * size) AS source_size"),
        F.sum(F.when(is_eligible, F.expr("n * size")).otherwise(0)).alias("available"),
    )
    targets_df = _allocate_targets(totals_df, weights_df, volume, max_copies)
    tilts_df = solve_tilts(
        strata_df.filter(is_eligible).withColumn("lever", tilt_scale),
        targets_df,
        max_copies,
    )

    source_params_df = join_null_safe(
        targets_df.select("source", "source_size", "target"), tilts_df, ["source"]
    )
    rates_df = (
        attach(doc_sizes_df, source_params_df, ["source"], salt=["doc_id", "size"])
        .withColumn("lever", tilt_scale)
        .withColumn("rate", F.when(is_eligible, tilted_rate(max_copies)).otherwise(0.0))
        .select("doc_id", "source", "size", "source_size", "target", "rate")
    )
    return _round_rates_to_copies(rates_df, seed).withColumn(
        "taken", F.expr("copies * size")
    )


def apply_mixture(
    docs_df: DataFrame, plan_df: DataFrame, doc_id: str = "doc_id"
) -> DataFrame:
    """Replicate documents according to a ``plan_mixture`` result, adding a zero-based ``copy_no``.

    Rows that share an id are deduplicated to one document, and their copy counts are summed. Rows
    with a null id cannot be joined and are dropped. Other columns are preserved, and an existing
    ``copy_no`` is overwritten.
    """
    copies_df = (
        plan_df.filter("copies > 0")
        .groupBy("doc_id")
        .agg(F.sum("copies").alias("copies"))
    )
    nested_df = docs_df.select(
        _as_quoted_column(doc_id).alias("doc_id"), F.struct("*").alias("doc")
    )
    return (
        nested_df.dropDuplicates(["doc_id"])
        .join(copies_df, "doc_id")
        .withColumn("copy_no", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .select(F.col("doc").withField("copy_no", F.col("copy_no")).alias("doc"))
        .select("doc.*")
    )


def _as_quoted_column(column: ColumnOrName) -> Column:
    return F.col(quoted(column)) if isinstance(column, str) else column


def _positive_or_zero(value: Column) -> Column:
    value = value.cast("double")
    return F.when(is_finite(value) & (value > 0), value).otherwise(0.0)


def _allocate_targets(
    totals_df: DataFrame, weights_df: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Add each source's ``limit`` and ``target``, allocating the token budget by water-filling.

    A target is the source's weight times a common level, capped at its limit. Sources saturate in
    order of limit / weight. Each source gives a candidate level, found by assuming that all earlier
    sources are saturated and splitting the remaining budget among the rest. The true level is the
    maximum of these candidates.
    """
    weight = F.sum(_positive_or_zero(F.col("weight")).cast("decimal(38, 18)")).alias(
        "weight"
    )
    sources_df = join_null_safe(
        totals_df, weights_df.groupBy("source").agg(weight), ["source"]
    )
    sources_df = materialize(
        sources_df.withColumn("limit", F.col("available") * max_copies)
    )
    budget = (sources_df.agg(F.sum("source_size")).first()[0] or 0) * float(volume)
    weighted_df = sources_df.filter("weight > 0").withColumn(
        "full_at", F.expr("limit / double(weight)")
    )
    cumulative_df = running_totals(
        weighted_df, ["full_at", "source"], ["limit", "weight"]
    )
    remaining_weight = F.expr("double(weight_total - weight_before)")
    level = cumulative_df.agg(
        F.max(F.try_divide(budget - F.col("limit_before"), remaining_weight))
    ).first()[0]
    uncapped_target = F.coalesce(F.col("weight").cast("double"), F.lit(0.0)) * (
        level or 0.0
    )
    return sources_df.withColumn("target", F.least(uncapped_target, "limit")).drop(
        "weight"
    )


def _round_rates_to_copies(rates_df: DataFrame, seed: int) -> DataFrame:
    """Round each ``rate`` up or down so that each source's token total is close to its target.

    Documents are ranked by the odds of a seeded uniform draw divided by the odds of the rate's
    fractional part (Rosén's Pareto sampling), and rounded up in that order until the target is
    reached. Then, per source, the rounding is flipped for the one document that most reduces the
    remaining gap.
    """
    base_copies, size = F.floor("rate"), F.col("size")
    fraction = F.col("rate") - base_copies
    uniform = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(_RANDOM_RANGE)) + 0.5
    ) / _RANDOM_RANGE
    sort_key = F.try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
    keyed_df = rates_df.withColumns(
        {
            "turn": F.coalesce(sort_key, uniform),
            "sure": base_copies * size,
            "optional": F.when(fraction > 0, size).otherwise(0),
        }
    )
    is_rounded_up = F.expr(
        "optional > 0 AND sure_total + optional_before + optional / 2 <= target"
    )
    rounded_df = materialize(
        running_totals(
            keyed_df, ["turn", "doc_id", "rate"], ["sure", "optional"], ["source"]
        ).select(
            *rates_df.columns,
            (base_copies + is_rounded_up.cast("long")).alias("copies"),
            F.when(is_rounded_up, -1).when(F.col("optional") > 0, 1).alias("other_way"),
            F.col("optional_before").alias("place"),
        )
    )
    gaps_df = rounded_df.groupBy("source").agg(
        F.expr("max(target) - sum(copies * size) AS gap")
    )
    corrections_df = (
        attach(rounded_df, gaps_df, ["source"], salt=["doc_id", "place"])
        .withColumn("miss", F.expr("abs(gap - other_way * size)"))
        .filter("miss < abs(gap)")
        .groupBy("source")
        .agg(F.min(F.struct("miss", "place"))["place"].alias("closer"))
    )
    corrected_copies = F.expr(
        "copies + IF(place = closer, nvl(other_way, 0), 0) AS copies"
    )
    joined_df = attach(rounded_df, corrections_df, ["source"], salt=["doc_id", "place"])
    return joined_df.select(*rates_df.columns, corrected_copies)
