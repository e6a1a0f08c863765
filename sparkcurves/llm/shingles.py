"""Word n-gram (shingle) sets, sorted by a corpus-wide ordering with the rarest n-grams first.

Each n-gram is encoded as a 63-bit integer that sorts in that order. From the most significant bit,
the code holds the n-gram's frequency grade from a sketch of the corpus, an inverse length grade,
and 55 bits of its hash. Length is a proxy for frequencies below the sketch's noise floor. The
ordering does not affect a join's result, but a good one reduces the number of candidate pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkcurves.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    spans,
)
from sparkcurves.llm.blocks import pack_binary, iter_row_blocks, unpack_binary
from sparkcurves.llm.words import WordSpans, is_whitespace

_NUM_COUNTERS = 1 << 20
_NUM_STRIPES = 256
_STRIPE_SCHEMA = "stripe long, counts binary"
_HASH_BITS = 55
_MAX_FREQUENCY_GRADE = 15
_BYTES_PER_GRADE = 4
# Codes below this belong to n-grams whose count is indistinguishable from sketch noise.
MIN_FREQUENT_CODE = (_MAX_FREQUENCY_GRADE + 1) << _HASH_BITS


def _split_lowercase_words(texts: pa.Array) -> WordSpans:
    data, offsets = unpack_binary(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    return WordSpans.find(
        data | (is_upper.view(np.uint8) * np.uint8(32)), offsets, ~is_whitespace(data)
    )


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_COUNTERS - 1)


@dataclass(frozen=True, eq=False)
class ShingleOrder:
    """An ordering of ``width``-word n-grams. ``crowding`` holds each counter's frequency grade."""

    width: int
    crowding: np.ndarray

    @classmethod
    def of_corpus(cls, docs: DataFrame, width: int) -> Self:
        """Build the ordering from a fixed-size sketch of the n-gram counts in the ``text`` column."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_NUM_COUNTERS, np.int64)
            for block in iter_row_blocks(batches, "text"):
                np.add.at(
                    counts,
                    _counter_indices(
                        _split_lowercase_words(block["text"]).ngrams(width)[0]
                    ),
                    1,
                )
            if counts.any():
                stripe_offsets = np.arange(_NUM_STRIPES + 1) * (
                    _NUM_COUNTERS // _NUM_STRIPES
                )
                stripes = pack_binary(counts.astype(np.float32), stripe_offsets)
                yield pa.record_batch(
                    {"stripe": np.arange(_NUM_STRIPES), "counts": stripes}
                )

        def merge_counts(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(_NUM_COUNTERS // _NUM_STRIPES)
            for batch in batches:
                total += (
                    unpack_binary(batch["counts"])[0]
                    .view(np.float32)
                    .reshape(len(batch), -1)
                    .sum(0)
                )
            yield pa.record_batch(
                {"stripe": [key[0].as_py()], "counts": [total.tobytes()]}
            )

        partial_counts_df = docs.select("text").mapInArrow(count_ngrams, _STRIPE_SCHEMA)
        counts = np.zeros((_NUM_STRIPES, _NUM_COUNTERS // _NUM_STRIPES))
        for stripe, total in (
            partial_counts_df.groupBy("stripe")
            .applyInArrow(merge_counts, _STRIPE_SCHEMA)
            .collect()
        ):
            counts[stripe] = np.frombuffer(total)
        median_count = np.median(counts)
        excess = np.maximum(counts.ravel() - median_count, 0) / (
            4 * np.sqrt(median_count) + 4
        )
        return cls(
            width,
            np.minimum(np.log2(1 + excess), _MAX_FREQUENCY_GRADE).astype(np.uint8),
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-gram codes in ascending order, and the per-text offsets."""
        words = _split_lowercase_words(texts)
        hashes, offsets = words.ngrams(self.width)
        text_indices = parent_indices(offsets)
        ngram_starts = spans(words.offsets[:-1], np.diff(offsets))
        ngram_ends = np.minimum(
            ngram_starts + self.width, words.offsets[1:][text_indices]
        )
        byte_offsets = lengths_to_offsets(words.lengths)
        length_grades = (
            byte_offsets[ngram_ends] - byte_offsets[ngram_starts]
        ) // _BYTES_PER_GRADE
        codes = (
            self.crowding[_counter_indices(hashes)].astype(np.int64) * MIN_FREQUENT_CODE
        )
        codes |= np.maximum(_MAX_FREQUENCY_GRADE - length_grades, 0) << _HASH_BITS
        codes |= (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        for start, end in pairwise(offsets.tolist()):
            codes[start:end].sort()
        is_first = run_start_mask(codes, text_indices)
        return codes[is_first], lengths_to_offsets(
            np.diff(offsets) - list_sums(~is_first, offsets)
        )
