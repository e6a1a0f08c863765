"""Mixtures of documents made up for the tests, against resharing by hand and bisection."""

import re
from fractions import Fraction
from itertools import cycle

import numpy as np
import pandas as pd
import pytest

from sparkcurves.llm import balancing, jobs
from sparkcurves.llm.mixing import apply_mixture, plan_mixture
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, split_words
from tests.support.frames import assert_rows_equal, collect_to_pandas, to_spark
from tests.support.sessions import get_physical_plan

WEIGHTS = {
    "hot": 1.0,
    "nearly full": 1.19,
    "full": 9.0,
    "rare": 0.002,
    None: 0.7,
    "unwanted": 0.0,
}


def expected_targets(
    sizes: dict, weights: dict, volume: float, max_copies: int = 2
) -> dict:
    """Allocate the budget by weight, cap sources at their limit, and redistribute the excess."""
    targets, budget = dict.fromkeys(sizes, 0), Fraction(volume) * sum(sizes.values())
    uncapped = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    while uncapped:
        targets |= {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_limit = [
            source
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        ]
        if not over_limit:
            break
        for source in over_limit:
            targets[source] = max_copies * sizes[source]
            budget -= targets[source]
            del uncapped[source]
    return {source: float(target) for source, target in targets.items()}


def group_by_source(df: pd.DataFrame) -> dict:
    groups = df.groupby("source", dropna=False)
    return {None if pd.isna(source) else source: group for source, group in groups}


def expected_rates(
    group: pd.DataFrame, target: float, tilt_scale, max_copies: int = 2
) -> pd.Series:
    low, high = -50.0, 50.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = np.minimum(
            group.prior * np.exp(np.minimum(tilt * tilt_scale, 99)), max_copies
        )
        low, high = (tilt, high) if rates @ group["size"] < target else (low, tilt)
    return rates


def assert_targets_met(plan: pd.DataFrame) -> None:
    assert plan.copies.between(np.floor(plan.rate), np.ceil(plan.rate)).all()
    assert (plan.taken == plan.copies * plan["size"]).all()
    for group in group_by_source(plan).values():
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2


@pytest.fixture(scope="module")
def corpus() -> pd.DataFrame:
    rng = np.random.default_rng(4)
    sources = rng.choice([*WEIGHTS, "unlisted"], 6000, p=[0.4] + [0.1] * 6)
    sizes = rng.lognormal(5, 1.3, 6000).astype(int) + 1
    priors = rng.choice([0.5, 1, 3], 6000)
    return pd.DataFrame(
        {"doc_id": range(6000), "source": sources, "size": sizes, "prior": priors}
    )


@pytest.fixture(scope="module")
def weights(spark):
    rows = [*WEIGHTS.items(), ("absent", 5.0)]
    return spark.createDataFrame(rows, "source string, weight double")


@pytest.fixture(scope="module")
def plan(spark, corpus, weights) -> pd.DataFrame:
    plan_df = plan_mixture(to_spark(spark, corpus), weights, "size", volume=0.65)
    return collect_to_pandas(plan_df).sort_values("doc_id", ignore_index=True)


def test_targets_and_rates_match_exponential_tilting_reference(corpus, plan):
    sizes = {
        source: int(group["size"].sum())
        for source, group in group_by_source(corpus).items()
    }
    targets = expected_targets(sizes, WEIGHTS, 0.65)
    for source, group in group_by_source(plan).items():
        np.testing.assert_allclose(group.target, targets[source], rtol=1e-12)
        expected = expected_rates(group.assign(prior=1), targets[source], group["size"])
        np.testing.assert_allclose(group.rate, expected, atol=1e-4)
    assert (
        set(group_by_source(plan)["full"].copies) == {2}
        and group_by_source(plan)["hot"].rate.nunique() > 99
    )


def test_copies_match_rates_and_meet_targets(plan):
    assert_targets_met(plan)
    for group in group_by_source(plan).values():
        assert group.taken.sum() == pytest.approx(group.target.iloc[0], rel=2e-4, abs=1)
    bucket_means = plan.groupby((plan.rate * 5).round())[["rate", "copies"]].mean()
    np.testing.assert_allclose(bucket_means.copies, bucket_means.rate, atol=0.12)


def test_plan_is_independent_of_row_order_and_partitioning(
    spark, at_scale, corpus, weights, plan
):
    shuffled = to_spark(spark, corpus.sample(frac=1, random_state=1)).repartition(13)
    assert_rows_equal(
        plan_mixture(shuffled, weights, "size", volume=0.65), plan, rtol=0, atol=0
    )


def test_per_token_entropy_scales_priors_uniformly(spark, corpus, weights):
    options = {"volume": 0.9, "max_copies": 3, "prior": "prior", "per_token": True}
    plan = collect_to_pandas(
        plan_mixture(to_spark(spark, corpus), weights, "size", **options)
    )
    assert_targets_met(plan)
    for group in group_by_source(plan.merge(corpus[["doc_id", "prior"]])).values():
        np.testing.assert_allclose(
            group.rate, expected_rates(group, group.target.iloc[0], 1, 3), atol=1e-4
        )


def test_job_converges_quickly_on_edge_cases_without_python_udfs(
    spark, tmp_path, monkeypatch
):
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(seed, seed * 7 % 90) for seed in range(150)],
        random_text(0, 100_000),
    ]
    sources = ["b", "Z", None, "é", "\U0001f600", "～", ""]
    rows = [*zip(range(len(texts)), texts, cycle(sources)), (900, None, "empty")]
    rows += [rows[20], rows[20], (None, "no id", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    conflicting_columns = [
        f"'mine' AS {name}" for name in ("size", "target", "weight", "pos", "rate", "n")
    ]
    docs.selectExpr("*", *conflicting_columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    physical_plans = []
    original_checkpoint = type(docs).checkpoint
    monkeypatch.setattr(
        type(docs),
        "checkpoint",
        lambda df: physical_plans.append(get_physical_plan(df))
        or original_checkpoint(df),
    )
    monkeypatch.setattr(balancing, "MAX_STEPS", 12)
    result = jobs.source_mixture(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian",
        "".join(physical_plans) + get_physical_plan(result),
    )

    names = [*sorted({source for *_, source in rows} - {None}), None]
    sizes = {
        name: sum(len(split_words(t)) for _, t, s in rows if s == name)
        for name in names
    }
    targets = expected_targets(sizes, dict(zip(names, cycle([3, 1, 2]))), 1.5)
    expected = [
        (i, len(split_words(text)), sizes[name], targets[name])
        for i, text, name in rows
    ]
    columns = ["doc_id", "size", "source_size", "target"]
    assert_rows_equal(result.select(columns), pd.DataFrame(expected, columns=columns))
    assert_targets_met(collect_to_pandas(result))


def test_excess_volume_is_capped_at_source_limits(spark, weights):
    rows = [
        (1, "hot", 5, 1.0),
        (2, "hot", None, 1.0),
        (3, "hot", 4, None),
        (4, "unwanted", 9, 1.0),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, size long, prior double"
    )
    plan = plan_mixture(docs, weights, "size", volume=50, prior="prior")
    assert sorted(plan.select("doc_id", "target", "taken").collect()) == [
        (1, 10, 10),
        (2, 10, 0),
        (3, 10, 0),
        (4, 0, 0),
    ]
    assert plan_mixture(docs.limit(0), weights, "size").collect() == []


def test_apply_mixture_replicates_documents(spark):
    rows = [(1, "a", 7), (2, "b", 7), (3, "c", 7), (3, "c", 7), (None, "d", 7)]
    docs = spark.createDataFrame(rows, "`the.id` long, copies string, copy_no int")
    copies = [(1, 2), (2, 0), (3, 1), (3, 0), (None, 1)]
    mixed = apply_mixture(
        docs, spark.createDataFrame(copies, "doc_id long, copies long"), "the.id"
    )
    assert sorted(mixed.collect()) == [(1, "a", 0), (1, "a", 1), (3, "c", 0)]
