"""Test token encoding, decoding and counting against the ``tokenizers`` library."""

import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkcurves.errors import SourceError
from sparkcurves.llm import bpe, jobs
from sparkcurves.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from sparkcurves.llm.token_counts import TokenCounter, count_tokens
from sparkcurves.llm.vocabulary import Vocabulary
from tests.llm.texts import EDGE_CASE_TEXTS, reference_token_ids, random_text
from tests.support.frames import assert_rows_equal
from tests.support.sessions import get_physical_plan

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)
fragments = st.sampled_from(
    [
        *"as't\n\t1²éΣİ.!",
        " ",
        "  ",
        "'ll",
        "'re",
        "\u0301",
        " ",
        "😀",
        "<|endoftext|>",
        "aaaa",
    ]
)
text_lists = st.lists(
    st.lists(fragments | st.text(max_size=3)).map("".join), min_size=1
)
LONG_TEXTS = [random_text(1, 200_000), "ab" * 100_000, "z" * 100_001]


@pytest.fixture(scope="module")
def counters(vocabularies) -> dict[str, TokenCounter]:
    return {name: TokenCounter(vocabulary) for name, vocabulary in vocabularies.items()}


def unpack_ids(ids: pa.Array) -> list[list[int]]:
    return [np.frombuffer(packed, bpe.PACKED_ID).tolist() for packed in ids.to_pylist()]


@parametrize_tokenizers
@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(texts=text_lists)
def test_token_ids_and_counts_match_reference(
    vocabularies, libraries, counters, name, texts
):
    expected = [reference_token_ids(libraries[name], text) for text in texts]
    assert unpack_ids(bpe.encode_texts(pa.array(texts), vocabularies[name])) == expected
    assert counters[name].count(pa.array(texts)).to_pylist() == list(map(len, expected))


@parametrize_tokenizers
def test_tokenization_matches_reference_across_code_points(
    vocabularies, libraries, name
):
    code_points = [*range(0xD800), *range(0xE000, 0x20000, 3)]
    texts = [
        "".join(f"a{chr(cp)}1 " for cp in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    texts += [f"A{chr(cp)}" for cp in [*range(0x400), *range(0x2000, 0x2070)]]
    expected = [reference_token_ids(libraries[name], text) for text in texts]
    assert unpack_ids(bpe.encode_texts(pa.array(texts), vocabularies[name])) == expected


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    id_lists=st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 50_300)), min_size=1
    )
)
def test_decoding_matches_reference(vocabularies, libraries, id_lists):
    decoded = bpe.decode_ids(
        pa.array(id_lists, pa.list_(pa.int32())), vocabularies[BYTE_TOKENIZER]
    )
    tokenizer = libraries[BYTE_TOKENIZER]
    assert decoded.to_pylist() == tokenizer.decode_batch(
        id_lists, skip_special_tokens=False
    )


@parametrize_tokenizers
def test_tokenizes_edge_case_and_long_texts_without_shuffle(
    documents, vocabularies, libraries, name
):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    counts_df = count_tokens(
        bpe.encode(documents(texts), vocabularies[name]), vocabularies[name]
    )
    expected = [reference_token_ids(libraries[name], text) for text in texts]
    rows = sorted(counts_df.select("doc_id", "ids", "n_tokens").collect())
    assert rows == [(doc_id, ids, len(ids)) for doc_id, ids in enumerate(expected)]
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(documents, vocabularies, packed):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXTS[0]]
    vocabulary = vocabularies[BYTE_TOKENIZER]
    decoded = bpe.decode(
        bpe.encode(documents(texts), vocabulary, packed=packed), vocabulary
    )
    assert [row.text for row in decoded.orderBy("doc_id").collect()] == [
        t or "" for t in texts
    ]


def test_decode_skips_null_and_unknown_ids(spark, vocabularies):
    df = spark.createDataFrame(
        [(None,), ([],), ([None, 64, -7, 99_999],)], "ids array<long>"
    )
    assert [
        row.text for row in bpe.decode(df, vocabularies[BYTE_TOKENIZER]).collect()
    ] == [
        "",
        "",
        "a",
    ]


@pytest.mark.parametrize("rows", [[], [("the", "old", "old", None)] * 2])
def test_overwrites_conflicting_columns_and_preserves_others(spark, vocabularies, rows):
    docs = spark.createDataFrame(
        rows, "`a.b` string, ids string, n_tokens string, text int"
    )
    vocabulary = vocabularies[BYTE_TOKENIZER]
    result = count_tokens(bpe.encode(docs, vocabulary, "a.b"), vocabulary, "a.b")
    assert result.collect() == [("the", [1169], 1, None)] * len(rows)


@pytest.mark.parametrize("flaw", ["normalizer", "merges"])
def test_rejects_incompatible_tokenizer(tmp_path, flaw):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER).read_text(encoding="utf-8")
    )
    if flaw == "normalizer":
        spec["normalizer"] = {"type": "NFKC"}
    else:
        spec["model"]["merges"].reverse()
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(SourceError, match="other.json"):
        Vocabulary.named("other.json", str(tmp_path))


def test_digest_and_count_jobs_match_reference_on_sample_data(
    spark, sample_dir, sample_documents, libraries
):
    texts = sample_documents.text
    id_arrays = [
        np.array(reference_token_ids(libraries[BYTE_TOKENIZER], text), "<u4")
        for text in texts
    ]
    expected_digests = sample_documents[["doc_id"]].assign(
        n_tokens=list(map(len, id_arrays)),
        ids_sha256=[hashlib.sha256(ids).hexdigest() for ids in id_arrays],
        decoded_sha256=[hashlib.sha256(text.encode()).hexdigest() for text in texts],
    )
    assert_rows_equal(jobs.round_trip_digests(spark, sample_dir), expected_digests)
    expected_counts = sample_documents[["doc_id"]].assign(
        n_bytes=[len(text.encode()) for text in texts],
        n_tokens=expected_digests.n_tokens,
        over_limit=expected_digests.n_tokens > 1024,
    )
    assert_rows_equal(jobs.token_counts(spark, sample_dir), expected_counts)
