import math
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkcurves.llm import jobs
from sparkcurves.llm.jobs import WORD_TOKENIZER
from sparkcurves.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.llm.texts import reference_token_ids
from tests.support.frames import assert_rows_equal, collect_to_pandas

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_pieces(
    ids_by_document: dict[int, list[int]], capacity: int
) -> pd.DataFrame:
    rows = []
    for doc_id, ids in ids_by_document.items():
        for piece, start in enumerate(range(0, len(ids) + 1, capacity)):
            piece_ids = [*ids, 0][start : start + capacity]
            rows.append(
                (doc_id, piece, start, len(piece_ids), zlib.crc32(packed(piece_ids)))
            )
    return pd.DataFrame(rows, columns=PIECE_COLUMNS)


def assert_contiguous(pieces: pd.DataFrame, capacity: int) -> None:
    ordered = pieces.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ordered.offset + ordered.length == ends).all() and ends.max() <= capacity


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(lengths, max_open):
    packer, free_spaces, fill_by_bin = BestFitPacker(20, max_open), [], {}
    for length in lengths:
        space = min((space for space in free_spaces if space >= length), default=20)
        if space < 20:
            free_spaces.remove(space)
        if space > length:
            free_spaces = [
                *sorted(free_spaces)[len(free_spaces) == max_open :],
                space - length,
            ]
        bin_id, offset = packer.place(length)
        assert offset == 20 - space == fill_by_bin.get(bin_id, 0)
        assert packer.n_open == len(free_spaces) <= max_open
        fill_by_bin[bin_id] = offset + length


def test_closes_fullest_bin_first():
    packer = BestFitPacker(capacity=10, max_open=2)
    assert [packer.place(length) for length in (6, 9, 7, 1)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]


def test_splits_only_oversized_documents_and_preserves_token_ids(spark):
    ids = {
        length: list(range(1, length + 1))
        for length in (0, 1, 3, 6, 7, 8, 15, 16, 5000)
    }
    rows = [(doc_id, packed(token_ids)) for doc_id, token_ids in ids.items()]
    docs = spark.createDataFrame(rows, "doc_id long, ids binary")
    packed_df = pack_documents(docs, capacity=8)
    assert_rows_equal(packed_df.select(PIECE_COLUMNS), expected_pieces(ids, 8))
    pieces = collect_to_pandas(packed_df).sort_values("offset")
    assert_contiguous(pieces, 8)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sequences == pieces.groupby("sequence_id").ids.agg(b"".join).to_dict()


def test_parallel_packing_is_dense_and_independent_of_partitioning(spark, at_scale):
    lengths = np.random.default_rng(1).lognormal(4, 1, 20_000).astype(int)
    docs = spark.createDataFrame(
        pd.DataFrame(
            {"doc_id": range(len(lengths)), "ids": [bytes(4 * n) for n in lengths]}
        )
    )
    options = {
        "capacity": 256,
        "open_bins": 256,
        "documents_per_lane": 4000,
        "keep_ids": False,
    }
    pieces = collect_to_pandas(pack_documents(docs, **options))
    assert_contiguous(pieces, 256)
    assert pieces.sequence_id.nunique() < 1.005 * (lengths + 1).sum() / 256
    assert_rows_equal(pack_documents(docs.repartition(3), **options), pieces)


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, packed([5]), "x"), ("a", None, "x"), *[("b", packed([7]), "x")] * 2]
    docs = spark.createDataFrame(rows, "`my.id` string, tokens binary, length string")
    docs = docs.selectExpr("*", "1 AS lane", "2 AS doc_id", "3 AS ids", "4 AS piece")
    [sequence] = assemble_sequences(
        pack_documents(docs, "my.id", "tokens", separator=9)
    ).collect()
    assert sequence.doc_ids == [None, "b", "b", "a"]
    assert sequence.ids == packed([5, 9, 7, 9, 7, 9, 9])


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(spark.createDataFrame([], "doc_id long, ids binary")).collect()
        == []
    )


def test_rejects_non_positive_sizes(spark):
    with pytest.raises(ValueError, match="positive"):
        pack_documents(
            spark.createDataFrame([], "doc_id long, ids binary"), open_bins=0
        )


def test_job_packs_sample_documents_near_optimally(
    spark, sample_dir, sample_documents, libraries
):
    ids = sample_documents.text.map(
        lambda text: reference_token_ids(libraries[WORD_TOKENIZER], text)
    )
    pieces = collect_to_pandas(jobs.packed_pieces(spark, sample_dir))
    assert_rows_equal(
        pieces[PIECE_COLUMNS],
        expected_pieces(dict(zip(sample_documents.doc_id, ids)), 2048),
    )
    assert_contiguous(pieces, 2048)
    assert pieces.sequence_id.nunique() <= math.ceil(pieces.length.sum() / 2048) + 1
