import re
from collections import Counter

import pandas as pd
import pytest

from sparkcurves.llm import jobs, quality
from sparkcurves.llm.quality import (
    POLICIES,
    Policy,
    Rule,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
)
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, split_words
from tests.support.frames import assert_rows_equal, collect_to_pandas
from tests.support.sessions import get_physical_plan

WORDS = random_text(1, 80).split()
# Synthetic low-quality texts, each violating exactly one rule.
RULE_VIOLATIONS = {
    Rule.TOO_FEW_WORDS: " ".join(WORDS[:49]),
    Rule.REPEATED_WORDS: " ".join(WORDS[:30] * 2),
    Rule.MANY_SYMBOLS: "| ".join(WORDS),
    Rule.REPEATED_LINES: f"menu\n{' '.join(WORDS)}\nmenu\nmenu\nmenu",
    Rule.SHORT_WORDS: " ".join(word[:2] for word in WORDS),
    Rule.LONG_WORDS: " ".join(word * 4 for word in WORDS),
    Rule.MOSTLY_CAPITALS: " ".join(WORDS).upper(),
    Rule.MOSTLY_DIGITS: " ".join(map(str, range(1000, 1080))),
    Rule.MANY_EXCLAMATIONS: "! ".join(WORDS),
    Rule.SHORT_LINES: "\n".join(WORDS),
}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (None, (0, 0, 0, 0, 0)),
        ("é é\t<b> \n \n \né é\t<b> \né é\t<b>", (9, 15, 6, 1, 9)),
        ("a b c d a b c e b c", (10, 10, 0, 0, 6)),
        ("a a a", (3, 3, 0, 0, 0)),
        ("a a a a", (4, 4, 0, 0, 4)),
    ],
)
def test_metrics_match_known_values(documents, text, expected):
    metrics = compute_quality_metrics(documents([text, text]).coalesce(1))
    assert metrics.select(*quality.METRIC_COLUMNS[:5]).collect() == [expected] * 2


def test_metrics_match_reference_implementation(documents, sample_documents):
    def expected_metrics(text: str) -> tuple:
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        n_words = len(words)
        n_chars = len("".join(words))
        n_repeated = len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for j in range(3)
            }
        )
        n_duplicate_lines, patterns = len(lines) - len(set(lines)), (
            "[#*$%&|<>]",
            "[A-Z]",
            "[0-9]",
            "!",
        )
        n_symbols, n_capitals, n_digits, n_exclamations = (
            len(re.findall(pattern, text)) for pattern in patterns
        )
        failures = [
            n_words < 50,
            n_repeated > n_words / 2,
            n_symbols > n_words / 10,
            n_duplicate_lines > len(lines) / 2,
        ]
        failures += [
            n_chars < 3 * n_words,
            n_chars > 10 * n_words,
            n_capitals > n_chars / 2,
            n_digits > n_chars / 2,
        ]
        failures += [n_exclamations > n_words / 4, n_words < 4 * len(lines)]
        bitmask = sum(rule for rule, failed in zip(Rule, failures) if failed)
        return (
            n_words,
            n_chars,
            n_symbols,
            n_duplicate_lines,
            n_repeated,
            len(lines),
            n_capitals,
            n_digits,
            n_exclamations,
            bitmask,
        )

    texts = [*EDGE_CASE_TEXTS, *RULE_VIOLATIONS.values(), *sample_documents.text]
    metrics = compute_quality_metrics(documents(texts)).drop("doc_id", "text")
    assert metrics.collect() == [expected_metrics(text or "") for text in texts]


def test_each_rule_sets_its_own_bit(documents):
    texts = [" ".join(WORDS[:50]), random_text(2, 300_000), *RULE_VIOLATIONS.values()]
    metrics = collect_to_pandas(
        compute_quality_metrics(documents(texts)).drop("text")
    ).sort_values("doc_id")
    assert metrics.failed_rules.tolist() == [0, 0, *RULE_VIOLATIONS] and set(
        RULE_VIOLATIONS
    ) == set(Rule)


def test_policies_and_ablations_require_only_stored_metrics(spark, documents, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(WORDS),
        *RULE_VIOLATIONS.values(),
        "!! ".join(WORDS).upper(),
    ]
    path = str(tmp_path / "ledger")
    compute_quality_metrics(documents(texts)).drop("text").write.parquet(path)
    metrics_df = spark.read.parquet(path)
    metrics_pdf = pd.read_parquet(path)
    assert [
        apply_policy(metrics_df, policy).where("kept").count() for policy in POLICIES
    ] == [10, 2, 1]

    def filter_passing(rules: Rule) -> pd.DataFrame:
        return metrics_pdf[metrics_pdf.failed_rules & int(rules) == 0]

    def expected_ablation(policy: Policy, rule: Rule) -> dict:
        regained = filter_passing(policy.rules & ~rule).drop(
            filter_passing(policy.rules).index
        )
        failed = metrics_pdf.drop(filter_passing(rule).index).failed_rules
        overlapping = [
            other for other in policy.rules & ~rule if (failed & int(other)).any()
        ]
        return {
            "policy_version": policy.version,
            "rule": rule.name.lower(),
            "n_kept": len(filter_passing(policy.rules)),
            "n_failed": len(failed),
            "n_regained": len(regained),
            "regained_words": regained.n_words.sum(),
            "overlapping_rules": sum(overlapping),
        }

    assert_rows_equal(
        compute_rule_ablations(metrics_df),
        [expected_ablation(p, rule) for p in POLICIES for rule in p.rules],
    )


def test_filter_evaluates_udf_once_and_preserves_conflicting_columns(spark):
    rows = [(" ".join(WORDS), None, "mine", "mine")] * 2 + [(None, 1, "mine", "mine")]
    schema = "`a.b` string, text int, n_words string, failed_rules string"
    docs = spark.createDataFrame(rows, schema)
    accepted = quality.filter_by_policy(docs, text="a.b")
    assert get_physical_plan(accepted).count("ArrowEvalPython") == 1
    assert accepted.collect() == rows[:2]
    assert [row.n_words for row in compute_quality_metrics(docs, "a.b").collect()] == [
        80,
        80,
        0,
    ]


def test_empty_input_returns_no_ablations(documents):
    assert (
        compute_rule_ablations(
            apply_policy(compute_quality_metrics(documents([])))
        ).collect()
        == []
    )


def test_standard_policy_matches_labels(spark, sample_dir):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    result = (
        collect_to_pandas(jobs.quality_verdicts(spark, sample_dir))
        .merge(labels)
        .query("n_words >= 50")
    )
    assert (result.kept == result.quality).all() and not result.kept.all()
