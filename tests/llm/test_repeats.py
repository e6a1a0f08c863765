"""Periodic runs, in texts made up for the tests, against a scan of every lag."""

import random
from fractions import Fraction
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkcurves.llm import jobs, minimizers
from sparkcurves.llm.arrays import lengths_to_offsets
from sparkcurves.llm.repeats import with_repeat_runs
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, split_words
from tests.support.frames import assert_rows_equal
from tests.support.sessions import get_physical_plan


def brute_force_runs(
    words: list, min_length: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return the (start, length, period) of every run by checking each possible period."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, pairs in groupby(a == b for a, b in zip(words, words[period:])):
            n_pairs = len(list(pairs))
            if is_match and n_pairs + period >= max(min_length, min_repeats * period):
                span = words[start : start + n_pairs + period]
                if all(span[lag:] != span[:-lag] for lag in range(1, period)):
                    runs.append((start, len(span), period))
            start += n_pairs
    return sorted(runs, key=lambda run: (run[0], run[2]))


def expected_report(doc_id: int | None, words: list[str]) -> dict:
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_words = [word for i, word in enumerate(words) if i not in dropped_indices]
    start, length, period = max(
        runs, key=lambda run: Fraction(*run[1:]), default=(None,) * 3
    )
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": 1000 * length // period if runs else None,
        "runs_sha256": sha256(
            "".join("%d,%d,%d\n" % run for run in runs).encode()
        ).hexdigest(),
        "collapsed_sha256": sha256(" ".join(collapsed_words).encode()).hexdigest(),
        "n_words": len(words),
        "n_dropped_words": len(dropped_indices),
    }


def nested_loops(seed: int, depth: int = 3) -> list[int]:
    """Generate nested repeats over a small alphabet, with partial final periods and random mutations."""
    rng = random.Random(seed)
    if depth == 0:
        return rng.choices(range(3), k=rng.randint(1, 5))
    unit = [
        s
        for _ in range(rng.randint(1, 2))
        for s in nested_loops(rng.random(), depth - 1)
    ]
    symbols = (unit * 5)[: rng.randint(len(unit), 4 * len(unit) + 2)]
    if rng.random() < 0.3:
        symbols[rng.randrange(len(symbols))] = 3
    return symbols


def found_in(texts: list[list[int]], min_length: int, min_repeats: int) -> list[tuple]:
    symbols = np.array(
        [10**6 * i + symbol for i, text in enumerate(texts) for symbol in text], int
    )
    offsets = lengths_to_offsets(np.array(list(map(len, texts)), int))
    return list(
        zip(*minimizers.find_periodic_runs(symbols, offsets, min_length, min_repeats))
    )


@settings(derandomize=True, database=None, deadline=None, max_examples=150)
@given(
    st.lists(st.integers().map(nested_loops), max_size=3),
    st.integers(1, 40),
    st.integers(3, 5),
)
def test_find_periodic_runs_matches_brute_force(texts, min_length, min_repeats):
    expected = [
        (start + sum(map(len, texts[:i])), length, period)
        for i, text in enumerate(texts)
        for start, length, period in brute_force_runs(text, min_length, min_repeats)
    ]
    assert found_in(texts, min_length, min_repeats) == expected


def test_run_requires_three_full_repeats_for_any_period():
    for period in range(8, 330):
        # Nearly all n-grams shorter than the period occur many times within this unit.
        unit = [*[0, 1] * period][: period - 1] + [2]
        texts = [unit * 3, (unit * 3)[:-1], [period] + [*range(period)] * 3]
        matching_runs = [run for run in found_in(texts, 24, 3) if run[2] == period]
        assert matching_runs == [
            (0, 3 * period, period),
            (6 * period, 3 * period, period),
        ]


def test_finds_all_runs_in_self_similar_sequences():
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 1500:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = [i.bit_count() % 2 for i in range(2048)]
    assert found_in([fibonacci], 24, 3) == brute_force_runs(fibonacci) != []
    assert found_in([thue_morse * 3], 24, 3) == [(0, 3 * 2048, 2048)]


def test_minimizers_match_window_minima_and_are_sparse():
    hashes = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, 50)
    expected = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    np.testing.assert_array_equal(minimizers.find_minimizers(hashes, 50), expected)
    assert len(expected) < 250


def test_report_matches_brute_force_on_edge_cases(spark):
    periodic_texts = [
        " ".join("aAé語"[symbol] for symbol in nested_loops(seed)) for seed in range(60)
    ]
    tied_text = "x y " * 12 + "stop " + "u v " * 12
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *periodic_texts, tied_text, "\tgo\r\n" * 30]),
        (None, tied_text),
        (None, tied_text),
    ]
    report = jobs.run_report(spark.createDataFrame(rows, "doc_id long, text string"))
    assert_rows_equal(
        report,
        [expected_report(doc_id, split_words(text)) for doc_id, text in rows],
        "doc_id",
    )


def test_finds_long_and_short_periods_in_very_long_texts(documents):
    chapter = random_text(1, 70_001)
    texts = [f"title {chapter} {chapter} {chapter} end", "again " * 500_000]
    first, second = with_repeat_runs(documents(texts)).orderBy("doc_id").collect()
    assert (first.runs, first.collapsed) == (
        [(1, 210_003, 70_001)],
        f"title {chapter} end",
    )
    assert (second.runs, second.collapsed) == ([(0, 500_000, 1)], "again ")


def test_collapsed_text_preserves_whitespace(documents):
    texts = [" Dear all,\n\n" + "buy  now\n" * 12 + "\tBye \n", "one\n\ntwo ", None]
    collapsed = (
        with_repeat_runs(documents(texts))
        .orderBy("doc_id")
        .select("collapsed")
        .collect()
    )
    assert collapsed == [(" Dear all,\n\nbuy  now\n\tBye \n",), ("one\n\ntwo ",), ("",)]


def test_preserves_other_columns_and_avoids_shuffle(spark):
    docs = spark.createDataFrame(
        [("a b " * 3, 1, 2)], "`the.text` string, Runs int, text int"
    )
    result = with_repeat_runs(docs, "the.text", min_length=6)
    assert result.collect() == [("a b " * 3, 2, 6, [(0, 6, 2)], 4, "a b ")]
    assert "Exchange" not in get_physical_plan(result)
    assert with_repeat_runs(docs.limit(0), "the.text").collect() == []
    with pytest.raises(ValueError, match="at least 3"):
        with_repeat_runs(docs, min_repeats=2)


def test_job_modifies_only_documents_with_runs(spark, sample_dir, sample_documents):
    result = (
        jobs.texts_without_repeats(spark, sample_dir).toPandas().set_index("doc_id")
    )
    original_texts = sample_documents.set_index("doc_id").text[result.index]
    assert ((result.text == original_texts) == (result.runs.map(len) == 0)).all()
