"""A toxicity classifier regularised to reduce false positives on mentions of identity groups.

Abusive text often names its target, so a naive classifier learns to associate identity terms with
toxicity. To counter this, each labelled sentence containing an identity term is paired with a
counterfactual copy in which the term is swapped, and any score difference is penalised (Garg et
al., "Counterfactual fairness in text classification through robustness", 2019).

The model is a logistic regression on words and their byte prefixes, which serve as
language-agnostic stems. Weights are non-negative, so benign words cannot offset abusive ones. As
spurious matches would then accumulate, a long text gets the score of its most toxic passage.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.functions.columns import quoted
from sparkcurves.llm.arrays import hash_spans, lengths_to_offsets, parent_indices
from sparkcurves.llm.blocks import (
    to_list_array,
    make_block_udf,
    iter_row_blocks,
    text_or_empty,
    unpack_binary,
)
from sparkcurves.llm.counterfactuals import IDENTITY_TERMS, IdentitySwapper
from sparkcurves.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from sparkcurves.llm.sampling import bounded_sample
from sparkcurves.llm.words import WordSpans
from sparkcurves.workspace import materialize

MAX_EXAMPLES = 20_000
PAIRING_PENALTY = 10.0
DECISION_THRESHOLD = 0.5
PASSAGE_WORDS = 128

_STEM_LENGTHS = (4, 5, 6, 7)
# Counts are divided by passage length raised to this power. Long passages have more spurious
# matches, but a single abusive sentence should still be detected.
_LENGTH_NORM_EXPONENT = 0.25
_MIN_TOXIC_TEXTS = 2
_MIN_LIFT = 2.0
_WEIGHT_UNIT = 2.0**-32
_ASCII_WORD_BYTES = np.array(
    [byte > 0x7F or chr(byte).isalnum() for byte in range(256)]
)
_FREQUENCY_SCHEMA = "key long, n long"
_DESIGN_SCHEMA = (
    "label int, columns array<int>, values array<float>, "
    "swap_columns array<int>, swap_values array<float>"
)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A logistic model with word and stem hashes (``keys``), their ``weights``, and a ``bias``."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
        pairing_penalty: float = PAIRING_PENALTY,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        max_examples: int = MAX_EXAMPLES,
    ) -> Self:
        """Train on the full texts of a bounded sample of the labelled documents.

        Labels other than 0 and 1, null ids and labels with no matching document are ignored. Null
        text is treated as empty, and examples are deduplicated by text and label. With no toxic
        examples, every text gets the same low score. Feature counting runs in Spark. The driver
        collects the sparse feature matrix, bounded only by ``max_examples``, but never the texts.

        Args:
            docs: The documents, with id and text columns.
            labels: The labels, with the same id column.
            id_col: The document id column, used as the join key.
            text_col: The column of ``docs`` to train on, and the model's only input.
            label_col: The label column of ``labels``, where 1 means toxic.
            pairing_penalty: The penalty on the squared logit change when identity terms are swapped.
            identity_terms: Groups of interchangeable single-word identity terms.
            max_examples: The maximum number of labelled rows to use, sampled by id hash.
        """
        id_expr = F.col(quoted(id_col)).alias("id")
        labels_df = labels.select(
            id_expr, F.col(quoted(label_col)).try_cast("double").alias("label")
        )
        labels_df = labels_df.where("id IS NOT NULL AND label IN (0, 1)")
        sample_df = F.broadcast(bounded_sample(labels_df, "id", max_examples))
        labelled_df = docs.select(id_expr, text_or_empty(text_col).alias("text")).join(
            sample_df, "id"
        )
        examples_df = materialize(
            labelled_df.selectExpr("text", "int(label) AS label").distinct()
        )
        keys = _select_features(examples_df)
        swapper = IdentitySwapper(identity_terms)
        design = examples_df.mapInArrow(
            lambda b: _build_design_rows(b, keys, swapper), _DESIGN_SCHEMA
        ).toArrow()
        weights, bias = fit_logistic(
            _to_sparse_matrix(design["columns"], design["values"], len(keys)),
            design["label"].to_numpy(),
            _to_sparse_matrix(design["swap_columns"], design["swap_values"], len(keys)),
            pairing_penalty,
        )
        return cls(keys[weights > 0], weights[weights > 0], bias)

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add a column with each full text's toxicity probability, without a shuffle.

        Null or empty text gets the model's minimum score. Text longer than ``PASSAGE_WORDS`` gets
        the maximum score over sliding windows of that many words. All rows are preserved, including
        duplicates, and an existing ``output_col`` is replaced. Empty input gives empty output.
        """
        return docs.withColumn(
            output_col, make_block_udf(self._scores, "double")(text_or_empty(text_col))
        )

    def drop_toxic(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows that score below ``DECISION_THRESHOLD``, unchanged."""
        score = make_block_udf(self._scores, "double")(text_or_empty(text_col))
        return docs.where(score < DECISION_THRESHOLD)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        row = (self.keys.tolist(), self.weights.tolist(), self.bias)
        schema = "keys array<long>, weights array<double>, bias double"
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        keys, weights, bias = spark.read.parquet(path).first()
        return cls(np.array(keys, np.int64), np.array(weights), bias)

    def _scores(self, texts: pa.Array) -> pa.Array:
        words = _split_lowercase_words(texts)
        hashes, positions = _hash_words_and_stems(words)
        weights = np.append(self.weights, 0.0)[pd.Index(self.keys).get_indexer(hashes)]
        n_words = np.clip(np.diff(words.offsets), 1.0, PASSAGE_WORDS)
        max_scores = _max_passage_scores(
            positions[weights > 0], weights[weights > 0], words.offsets
        )
        return pa.array(
            sigmoid(max_scores * n_words**-_LENGTH_NORM_EXPONENT + self.bias)
        )


def _max_passage_scores(
    positions: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's maximum weight sum over sliding windows of ``PASSAGE_WORDS`` words."""
    order = np.argsort(positions)
    positions = positions[order]
    # Fixed-point sums are exact, so a score does not depend on the preceding texts in the block.
    prefix_sums = lengths_to_offsets(
        np.rint(weights[order] / _WEIGHT_UNIT).astype(np.int64)
    )
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    window_ends = np.searchsorted(
        positions, np.minimum(positions + PASSAGE_WORDS, offsets[text_indices + 1])
    )
    max_sums = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_sums, text_indices, prefix_sums[window_ends] - prefix_sums[:-1])
    return max_sums * _WEIGHT_UNIT


def _split_lowercase_words(texts: pa.Array) -> WordSpans:
    data, offsets = unpack_binary(pc.utf8_lower(texts))
    is_word_byte = _ASCII_WORD_BYTES.take(data)
    # Treat Latin-1 symbols (UTF-8 lead byte C2) and U+2000 to U+2FFF (lead byte E2) as delimiters.
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)
        ] = False
    return WordSpans.find(data, offsets, is_word_byte)


def _hash_words_and_stems(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and stem, and the position of the word it came from."""
    keys = [words.hashes()]
    positions = [np.arange(len(words.starts))]
    for n_bytes in _STEM_LENGTHS:
        word_indices = np.flatnonzero(words.lengths >= n_bytes)
        keys.append(
            ~hash_spans(
                words.data,
                words.starts[word_indices],
                np.full(len(word_indices), n_bytes),
            )
        )
        positions.append(word_indices)
    return np.concatenate(keys).view(np.int64), np.concatenate(positions)


def _extract_features(texts: pa.Array, keys: np.ndarray) -> SparseMatrix:
    """Build a length-normalised feature matrix over ``keys``, with one entry per occurrence."""
    words = _split_lowercase_words(texts)
    hashes, positions = _hash_words_and_stems(words)
    columns = pd.Index(keys).get_indexer(hashes)
    rows = parent_indices(words.offsets)[positions[columns >= 0]]
    columns = columns[columns >= 0]
    scales = np.maximum(np.diff(words.offsets), 1.0) ** -_LENGTH_NORM_EXPONENT
    return SparseMatrix(rows, columns, scales[rows], (len(texts), len(keys)))


def _document_frequencies(
    examples_df: DataFrame, candidate_keys: np.ndarray | None = None
) -> DataFrame:
    """Return each ``key``'s document frequency ``n``, optionally limited to ``candidate_keys``."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_index = None if candidate_keys is None else pd.Index(candidate_keys)
        for block in iter_row_blocks(batches, "text"):
            words = _split_lowercase_words(block["text"])
            keys, positions = _hash_words_and_stems(words)
            text_indices = parent_indices(words.offsets)[positions]
            keys, counts = np.unique(
                keys[~pd.Index(keys + text_indices).duplicated()], return_counts=True
            )
            selected = (
                slice(None) if key_index is None else key_index.get_indexer(keys) >= 0
            )
            yield pa.record_batch({"key": keys[selected], "n": counts[selected]})

    return (
        examples_df.mapInArrow(count_keys, _FREQUENCY_SCHEMA)
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _select_features(examples_df: DataFrame) -> np.ndarray:
    """Select keys found in multiple toxic texts whose lift over clean texts exceeds ``_MIN_LIFT``."""
    toxic_df = examples_df.where("label = 1")
    clean_df = examples_df.where("label = 0")
    n_toxic, n_total = examples_df.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    candidates = (
        _document_frequencies(toxic_df).where(F.col("n") >= _MIN_TOXIC_TEXTS).toArrow()
    )
    keys = candidates["key"].to_numpy()
    toxic_counts = candidates["n"].to_numpy()
    clean_counts_by_key = (
        _document_frequencies(clean_df, keys)
        .toArrow()
        .to_pandas()
        .set_index("key")["n"]
    )
    clean_counts = clean_counts_by_key.reindex(keys, fill_value=0).to_numpy()
    return np.sort(
        keys[toxic_counts * (n_total - n_toxic) > _MIN_LIFT * clean_counts * n_toxic]
    )


def _build_design_rows(
    batches: Iterator[pa.RecordBatch], keys: np.ndarray, swapper: IdentitySwapper
) -> Iterator[pa.RecordBatch]:
    """Yield each example's features and the feature difference of its counterfactual sentences."""
    for block in iter_row_blocks(batches, "text"):
        pairs = zip(*map(swapper.pair, block["text"].to_pylist()))
        original, swapped = (
            _extract_features(pa.array(texts, pa.string()), keys) for texts in pairs
        )
        columns, values = _sum_sparse_matrices(_extract_features(block["text"], keys))
        swap_columns, swap_values = _sum_sparse_matrices(
            original, swapped._replace(values=-swapped.values)
        )
        yield pa.record_batch(
            [block["label"], columns, values, swap_columns, swap_values],
            ["label", "columns", "values", "swap_columns", "swap_values"],
        )


def _sum_sparse_matrices(*matrices: SparseMatrix) -> tuple[pa.ListArray, pa.ListArray]:
    """Sum sparse matrices and return the column indices and values of each row's non-zero entries."""
    n_rows, n_columns = matrices[0].shape
    flat_indices = np.concatenate(
        [matrix.rows * n_columns + matrix.columns for matrix in matrices]
    )
    flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
    sums = np.bincount(inverse, np.concatenate([matrix.values for matrix in matrices]))
    rows, columns = np.divmod(flat_indices[sums != 0], n_columns)
    offsets = np.searchsorted(rows, np.arange(n_rows + 1))
    return to_list_array(columns.astype("i4"), offsets), to_list_array(
        sums[sums != 0].astype("f4"), offsets
    )


def _to_sparse_matrix(
    columns: pa.ChunkedArray, values: pa.ChunkedArray, n_columns: int
) -> SparseMatrix:
    rows = np.repeat(np.arange(len(columns)), pc.list_value_length(columns).to_numpy())
    flat_columns, flat_values = (
        pc.list_flatten(lists).to_numpy() for lists in (columns, values)
    )
    shape = len(columns), n_columns
    return SparseMatrix(
        rows, flat_columns.astype(np.intp), flat_values.astype(float), shape
    )
