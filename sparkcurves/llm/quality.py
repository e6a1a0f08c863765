"""Text quality filtering based on per-document metrics and a bitmask of failed rules.

Texts are scanned once to compute metrics. Each rule then sets one bit of ``failed_rules``, and all
downstream steps operate on that column: a policy is a bitmask, and a rule ablation is an
aggregation over the distinct masks. Changing the policy never requires rescanning the texts.
"""

from collections.abc import Sequence
from enum import IntFlag
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.llm.arrays import list_sums, parent_indices, spans
from sparkcurves.llm.blocks import (
    make_block_udf,
    text_or_empty,
    unpack_binary,
    with_struct_fields,
)
from sparkcurves.llm.words import WordSpans, is_whitespace, is_utf8_start_byte

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_exclamations",
)


class Rule(IntFlag):
    """Bit flags for ``failed_rules``. Values are persisted, so a new rule must use a new bit."""

    TOO_FEW_WORDS = 1 << 0
    REPEATED_WORDS = 1 << 1
    MANY_SYMBOLS = 1 << 2
    REPEATED_LINES = 1 << 3
    SHORT_WORDS = 1 << 4
    LONG_WORDS = 1 << 5
    MOSTLY_CAPITALS = 1 << 6
    MOSTLY_DIGITS = 1 << 7
    MANY_EXCLAMATIONS = 1 << 8
    SHORT_LINES = 1 << 9


FAILURE_CONDITIONS = {
    Rule.TOO_FEW_WORDS: "n_words < 50",
    Rule.REPEATED_WORDS: "100 * n_repeat_words > 50 * n_words",
    Rule.MANY_SYMBOLS: "100 * n_symbols > 10 * n_words",
    Rule.REPEATED_LINES: "100 * n_dup_lines > 50 * n_lines",
    Rule.SHORT_WORDS: "word_chars < 3 * n_words",
    Rule.LONG_WORDS: "word_chars > 10 * n_words",
    Rule.MOSTLY_CAPITALS: "100 * n_capitals > 50 * word_chars",
    Rule.MOSTLY_DIGITS: "100 * n_digits > 50 * word_chars",
    Rule.MANY_EXCLAMATIONS: "100 * n_exclamations > 25 * n_words",
    Rule.SHORT_LINES: "n_words < 4 * n_lines",
}


class Policy(NamedTuple):
    """A versioned filter that rejects documents failing any of its ``rules``."""

    version: int
    rules: Rule

    def violations(self) -> Column:
        """Return ``failed_rules`` masked to the rules this policy enforces."""
        return F.col("failed_rules").bitwiseAND(int(self.rules))

    def accepts(self) -> Column:
        """Return a predicate that is true for rows with no violations."""
        return self.violations() == 0


BASE_POLICY = Policy(1, Rule.TOO_FEW_WORDS | Rule.REPEATED_WORDS)
STANDARD_POLICY = Policy(2, ~Rule.SHORT_LINES)
# Also drops lists, verse and tables.
PROSE_POLICY = Policy(3, STANDARD_POLICY.rules | Rule.SHORT_LINES)
POLICIES = (BASE_POLICY, STANDARD_POLICY, PROSE_POLICY)


def compute_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``METRIC_COLUMNS`` and the ``failed_rules`` bitmask, computed over each full text.

    Words are delimited by ASCII whitespace, and lines by line feeds. ``word_chars`` counts the
    code points in words and ``n_symbols`` the characters in ``SYMBOLS``. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any trigram that occurs more than once in the text. Only ASCII
    capitals, digits and exclamation marks are counted.

    Null or empty texts get 0 for every metric and therefore fail ``TOO_FEW_WORDS``. All rows are
    preserved, including duplicates, and existing columns with the same names as the outputs are
    overwritten. Empty input produces empty output.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics_df = with_struct_fields(
        docs, make_block_udf(_measure_texts, schema)(text_or_empty(text))
    )
    bits = [
        F.when(F.expr(condition), int(rule)).otherwise(0)
        for rule, condition in FAILURE_CONDITIONS.items()
    ]
    failed_rules = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    return metrics_df.withColumn("failed_rules", failed_rules.cast("long"))


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add or overwrite ``kept`` (whether the row passes the policy) and ``policy_version``."""
    return metrics_df.withColumns(
        {"kept": policy.accepts(), "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = STANDARD_POLICY, text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``policy``, preserving the input schema even if names collide."""
    wrapped_df = docs.select(
        text_or_empty(text).alias("text"), F.struct("*").alias("row")
    )
    return compute_quality_metrics(wrapped_df).where(policy.accepts()).select("row.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each rule from each policy, in one pass over the metrics.

    Returns:
        One row per ``policy_version`` and ``rule``, with counts of documents that pass the policy
        (``n_kept``) and that fail the rule (``n_failed``), counts of documents and words recovered
        by removing the rule (``n_regained``, ``regained_words``), and a bitmask of the policy's
        other rules that fail on any of the same documents (``overlapping_rules``). Empty input
        produces no rows.
    """
    counts_by_mask = metrics_df.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name.lower()).alias("rule"),
            F.lit(int(rule)).alias("bit"),
            policy.violations().alias("violations"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return (
        counts_by_mask.select("docs", "words", F.inline(F.array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if(violations = 0, docs, 0)) AS n_kept"),
            F.expr("sum(if(violations & bit != 0, docs, 0)) AS n_failed"),
            F.expr("sum(if(violations = bit, docs, 0)) AS n_regained"),
            F.expr("sum(if(violations = bit, words, 0)) AS regained_words"),
            F.expr(
                "bit_or(if(violations & bit != 0, violations ^ bit, 0)) AS overlapping_rules"
            ),
        )
    )


def _measure_texts(texts: pa.Array) -> pa.StructArray:
    data, offsets = unpack_binary(texts)
    in_word = ~is_whitespace(data)
    words = WordSpans.find(data, offsets, in_word)
    n_lines, n_dup_lines = _count_lines(data.tobytes(), offsets)
    is_symbol = reduce(np.logical_or, (data == symbol for symbol in SYMBOLS))
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(offsets)
        - list_sums(~(in_word & is_utf8_start_byte(data)), offsets),
        "n_symbols": list_sums(is_symbol, offsets),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": list_sums((data >= ord("A")) & (data <= ord("Z")), offsets),
        "n_digits": list_sums((data >= ord("0")) & (data <= ord("9")), offsets),
        "n_exclamations": list_sums(data == ord("!"), offsets),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in METRIC_COLUMNS], METRIC_COLUMNS
    )


def _count_lines(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    counts = np.empty((2, len(offsets) - 1), np.int64)
    for index, (start, end) in enumerate(pairwise(offsets.tolist())):
        lines = [
            line for line in data[start:end].split(b"\n") if line and not line.isspace()
        ]
        counts[:, index] = len(lines), len(lines) - len(set(lines))
    return counts


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    ngram_hashes, offsets = words.ngrams(REPEAT_WINDOW)
    is_duplicate = pd.Index(
        ngram_hashes + parent_indices(offsets).view(np.uint64)
    ).duplicated(keep=False)
    duplicate_starts = spans(words.offsets[:-1], np.diff(offsets))[is_duplicate]
    is_covered = np.zeros(len(words.starts), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[duplicate_starts + shift] = True
    return list_sums(is_covered, words.offsets)
