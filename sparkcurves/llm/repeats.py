"""Detect and collapse consecutive verbatim repetitions within a text.

Looping generators, broken templates and keyword spam all produce such repetitions, with periods
from one word to thousands. Words are delimited by spaces, tabs and line breaks, and compared
exactly. A *run* is a maximal periodic span of words: extending it in either direction would break
its smallest period. Runs may overlap, or be nested within one period of a longer run.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.columns import ColumnOrName
from sparkcurves.llm.arrays import list_sums, lengths_to_offsets, parent_indices
from sparkcurves.llm.blocks import (
    make_block_udf,
    pack_binary,
    text_or_empty,
    unpack_binary,
    with_struct_fields,
)
from sparkcurves.llm.minimizers import Runs, find_periodic_runs
from sparkcurves.llm.words import WordSpans, is_whitespace

MIN_LENGTH = 24
MIN_REPEATS = 3

_RESULT_SCHEMA = (
    "n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_dropped_words long, collapsed string"
)


def with_repeat_runs(
    docs: DataFrame,
    text: str = "text",
    min_length: int = MIN_LENGTH,
    min_repeats: int = MIN_REPEATS,
    keep_layout: bool = True,
) -> DataFrame:
    """Add each text's runs and a copy of the text with repeats removed, without a shuffle.

    All rows (including duplicates) and columns are preserved, except that columns with the same
    names as the outputs are overwritten. Null or empty texts have no words or runs and collapse to
    an empty string. Each text is searched in full for all periods within a single task, regardless
    of length. Empty input produces empty output.

    Args:
        docs: DataFrame with a text column.
        text: Name of the column to search.
        min_length: Minimum run length in words.
        min_repeats: Minimum number of complete periods in a run. Must be at least three.
        keep_layout: Preserve trailing whitespace and the whitespace before each retained word, so
            texts without runs are unchanged. If false, join retained words with single spaces.

    Returns:
        The input rows with ``n_words``; ``runs``, each with a zero-based ``start``, a ``length`` and
        a ``period`` in words, sorted by start and then period; ``n_dropped_words``, the number of
        words in any run after its first period; and ``collapsed``, the text without those words.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"min_repeats must be at least {MIN_REPEATS}, not {min_repeats}"
        )
    detect = partial(_detect_repeats, min_length, min_repeats, keep_layout)
    return with_struct_fields(
        docs, make_block_udf(detect, _RESULT_SCHEMA)(text_or_empty(text))
    )


def strongest_run(runs: ColumnOrName = "runs") -> Column:
    """Return the run with the highest length-to-period ratio (earliest on ties), or null if none."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        has_higher_ratio = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_higher_ratio, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_ratio)


def _detect_repeats(
    min_length: int, min_repeats: int, keep_layout: bool, texts: pa.Array
) -> pa.Array:
    data, text_offsets = unpack_binary(texts)
    in_word = ~is_whitespace(data)
    words = WordSpans.find(data, text_offsets, in_word)
    text_indices = parent_indices(words.offsets)
    encoded_words = pack_binary(
        data[in_word], lengths_to_offsets(words.lengths)
    ).dictionary_encode()
    word_ids = (
        text_indices * len(encoded_words.dictionary) + encoded_words.indices.to_numpy()
    )
    runs = find_periodic_runs(word_ids, words.offsets, min_length, min_repeats)

    is_dropped = _range_mask(
        runs.starts + runs.periods, runs.starts + runs.lengths, len(word_ids)
    )
    keep_mask = ~_repeated_byte_mask(words, runs)
    if not keep_layout:
        data = np.where(in_word, data, np.uint8(ord(" ")))
        in_word[words.starts[1:][np.diff(text_indices) == 0] - 1] = True
        keep_mask &= in_word
    collapsed_offsets = text_offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), text_offsets
    )

    starts = runs.starts - words.offsets[text_indices[runs.starts]]
    run_structs = pa.StructArray.from_arrays(
        [starts, *runs[1:]], ["start", "length", "period"]
    )
    fields = {
        "n_words": np.diff(words.offsets),
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(runs.starts, words.offsets), run_structs
        ),
        "n_dropped_words": list_sums(is_dropped, words.offsets),
        "collapsed": pack_binary(data[keep_mask], collapsed_offsets).view(pa.string()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _repeated_byte_mask(words: WordSpans, runs: Runs) -> np.ndarray:
    """Return a mask of the bytes from the end of each run's first period to the end of the run."""
    ends = words.starts + words.lengths
    last_kept_word = runs.starts + runs.periods - 1
    last_word = runs.starts + runs.lengths - 1
    return _range_mask(ends[last_kept_word], ends[last_word], len(words.data))


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any of the ranges, which may overlap."""
    endpoints = np.concatenate([starts, ends])
    order = np.argsort(endpoints)
    depths = np.where(order < len(starts), 1, -1).cumsum()
    return np.repeat(
        np.r_[False, depths > 0], np.diff(endpoints[order], prepend=0, append=size)
    )
