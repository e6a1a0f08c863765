"""Compare model families using the test errors from repeated experiments.

*Scores* are rows with a ``model`` and its ``mse``. They may include duplicates and reruns. Rows
with an unknown model label or a non-finite error are ignored.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkcurves.functions.columns import alias_columns
from sparkcurves.functions.numeric import finite_or_null
from sparkcurves.operators.joins import attach
from sparkcurves.operators.keys import grouped
from sparkcurves.operators.ordering import compute_exact_quantiles
from sparkcurves.operators.scoring import sort_key_from_list, mark_best
from sparkcurves.operators.study import MODELS
from sparkcurves.workspace import materialize

# Models in each family. Families are listed in tie-breaking order.
FAMILIES = {
    "basis": ("regression_spline", "smoothing_spline"),
    "local": ("local",),
    "polynomial": ("quadratic",),
}

# Box plot quartiles, and the distance from the box to the outlier fences in IQRs.
QUARTILES = {"q1": 0.25, "median_mse": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def _lowest_score(models: Sequence[str]) -> Column:
    """Return an aggregate for the lowest finite error among the given models."""
    return F.min(F.when(F.col("model").isin(*models), finite_or_null("mse")))


def _rank_by_score(scores: Mapping[str, Column]) -> Column:
    """Return an array of the non-null scores and their names, best first, ties in input order."""
    entries = [
        F.struct(
            score.alias("score"), F.lit(index).alias("place"), F.lit(name).alias("name")
        )
        for index, (name, score) in enumerate(scores.items())
    ]
    return F.sort_array(
        F.filter(F.array(*entries), lambda entry: entry["score"].isNotNull())
    )


@grouped
def best_models(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ``best_model``, ``best_mse`` and count of scored models, ``n_models``."""
    ranking = _rank_by_score({model: _lowest_score([model]) for model in MODELS})
    return (
        scores.groupBy(*by)
        .agg(ranking.alias("podium"))
        .selectExpr(
            *by,
            "bigint(size(podium)) AS n_models",
            "get(podium, 0).name AS best_model",
            "get(podium, 0).score AS best_mse",
        )
    )


@grouped
def by_family(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``basis_mse``, ``local_mse`` and ``polynomial_mse`` per repetition, keyed by ``by``.

    The basis family takes the lower of two test errors, so its score is slightly optimistic.
    ``Study.honest_choice`` evaluates a model selected without using the test rows.
    """
    min_errors = {
        f"{family}_mse": _lowest_score(models) for family, models in FAMILIES.items()
    }
    return scores.groupBy(*by).agg(*alias_columns(min_errors))


@grouped
def stack_families(repetitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the result of ``by_family`` into one row per ``family``, with a nullable ``mse``."""
    renamed = repetitions.withColumnsRenamed(
        {f"{family}_mse": family for family in FAMILIES}
    )
    return renamed.unpivot(list(by), list(FAMILIES), "family", "mse")


def _summary_aggregates() -> list[Column]:
    return [
        F.count("mse").alias("n_reps"),
        F.avg("mse").alias("mean_mse"),
        F.stddev_samp("mse").alias("sd_mse"),
        F.min("mse").alias("min_mse"),
        F.max("mse").alias("max_mse"),
    ]


def _outlier_side() -> Column:
    """Return 'low' or 'high' for a score outside its row's IQR fences, otherwise null."""
    mse = F.col("mse")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = (q3 - q1) * IQR_MULTIPLIER
    return F.when(mse < q1 - margin, "low").when(mse > q3 + margin, "high")


def _box_plot_aggregates() -> list[Column]:
    """Return box plot aggregates for scores that have their group's quartiles and a ``side``."""
    return [
        *[F.max(name).alias(name) for name in QUARTILES],
        F.expr("min(least(IF(side = 'low', NULL, mse), q1)) AS whisker_lo"),
        F.expr("max(greatest(IF(side = 'high', NULL, mse), q3)) AS whisker_hi"),
        F.count("side").alias("n_outliers"),
    ]


@grouped
def summarize(repetitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of each family's error."""
    return (
        stack_families(repetitions, by)
        .groupBy(*by, "family")
        .agg(*_summary_aggregates())
    )


@grouped
def leading_families(repetitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the families with the lowest and second-lowest mean error, or nulls if absent."""
    ranking = _rank_by_score({family: F.avg(f"{family}_mse") for family in FAMILIES})
    return (
        repetitions.groupBy(*by)
        .agg(ranking.alias("podium"))
        .selectExpr(
            *by,
            "get(podium, 0).name AS best_family",
            "get(podium, 0).score AS best_mean",
            "get(podium, 1).name AS second_family",
            "get(podium, 1).score AS second_mean",
        )
    )


@grouped
def paired_differences(repetitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return win counts, the mean difference and its standard error for each pair of families.

    Only repetitions in which both families have a score are counted.
    """
    pairs = [
        F.struct(
            F.lit(family_a).alias("family_a"),
            F.lit(family_b).alias("family_b"),
            F.expr(f"{family_a}_mse - {family_b}_mse AS gap"),
        )
        for family_a, family_b in combinations(FAMILIES, 2)
    ]
    diff = F.col("gap")
    return (
        repetitions.select(*by, F.inline(F.array(*pairs)))
        .groupBy(*by, "family_a", "family_b")
        .agg(
            F.count(diff).alias("n_pairs"),
            F.count_if(diff < 0).alias("wins_a"),
            F.count_if(diff > 0).alias("wins_b"),
            F.avg(diff).alias("mean_diff"),
            F.try_divide(F.stddev_samp(diff), F.sqrt(F.count(diff))).alias("se_diff"),
        )
    )


@grouped
def against_quartiles(repetitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the score per ``rep`` and family, joined to the family's exact quartiles.

    Scales to any number of repetitions. ``side`` is 'low' or 'high' for the outliers that a box
    plot draws as individual points.
    """
    keys = [*by, "family"]
    scores = stack_families(materialize(repetitions), [*by, "rep"]).filter(
        "mse IS NOT NULL"
    )
    quartiles = compute_exact_quantiles(scores, "mse", QUARTILES, keys)
    return attach(scores, quartiles, keys, salt=["rep"]).withColumn(
        "side", _outlier_side()
    )


@grouped
def boxes_of(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of ``against_quartiles`` into the statistics of ``box_figures``."""
    return scores.groupBy(*by, "family").agg(
        F.count("mse").alias("n_reps"), *_box_plot_aggregates()
    )


@grouped
def box_figures(repetitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact quartiles, whiskers and outlier count of each family that has scores.

    Scales to any number of repetitions.
    """
    return boxes_of(against_quartiles(repetitions, by), by)


def verdict(repetitions: DataFrame) -> DataFrame:
    """Return summary and box plot statistics, ``outliers`` and ``is_best`` per family of one study.

    The number of repetitions is bounded by a study parameter, so they all fit in a single task.
    """
    family_window = Window.partitionBy("family")
    quartiles = {
        name: F.percentile("mse", level).over(family_window)
        for name, level in QUARTILES.items()
    }
    outliers = F.expr("sort_array(collect_list(nvl2(side, mse, NULL))) AS outliers")
    family_stats = (
        stack_families(repetitions)
        .withColumns(quartiles)
        .withColumn("side", _outlier_side())
        .groupBy("family")
        .agg(*_summary_aggregates(), *_box_plot_aggregates(), outliers)
    )
    return mark_best(
        family_stats, "mean_mse", [sort_key_from_list("family", list(FAMILIES))]
    )
