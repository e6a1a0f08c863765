import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from sparkcurves.errors import SourceError
from sparkcurves.llm import jobs
from sparkcurves.llm.jobs import BYTE_TOKENIZER
from sparkcurves.llm.shards import (
    SPANS_FOLDER,
    ShardLayout,
    FeistelPermutation,
    read_sequences,
    shard_file_name,
    write_shards,
)
from tests.llm.texts import reference_token_ids
from tests.support.frames import collect_to_pandas

SMALL_SHARD_OPTIONS = {
    "separator": 0,
    "key": "first",
    "sequence_length": 16,
    "sequences_per_shard": 50,
}


def read_all_sequences(shard_dir, start_slot: int = 0) -> np.ndarray:
    return np.concatenate(
        [batch for _, batch in read_sequences(str(shard_dir), start_slot, 7)]
    )


def read_token_stream(shard_dir) -> list[int]:
    """Return the stored token IDs in their original order, including the last sequence's padding."""
    layout = ShardLayout.read(str(shard_dir))
    return (
        read_all_sequences(shard_dir)[layout.order.slots(np.arange(layout.n_sequences))]
        .ravel()
        .tolist()
    )


@pytest.fixture(scope="module")
def lists() -> list[list[int] | None]:
    rng = np.random.default_rng(2)
    random_id_lists = [
        rng.integers(1, 60_000, length).tolist() for length in rng.integers(0, 90, 200)
    ]
    return [None, [], [5, 5], [5, 5], *random_id_lists, list(range(1, 30_001))]


@pytest.fixture(scope="module")
def written(spark, lists, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards") / "époque 1"
    docs = spark.createDataFrame(
        [(ids, "x") for ids in lists], "ids array<int>, stream string"
    )
    return shard_dir, collect_to_pandas(
        write_shards(docs, str(shard_dir), 60_000, **SMALL_SHARD_OPTIONS)
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.integers(0, 5000), st.text())
def test_permutation_is_invertible_for_any_size(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    assert sorted(permutation.slots(indices)) == list(indices)
    assert list(permutation.sequences(permutation.slots(indices))) == list(indices)


def test_permutation_is_well_shuffled_and_depends_on_key():
    indices = np.arange(100_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indices), key).slots(indices) for key in "ab"
    )
    correlations = np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.02
    assert FeistelPermutation(10**12, "a").slots(indices).std() > 2.8e11


def test_shards_contain_every_token_once_in_shuffled_order(written, lists):
    shard_dir, manifest = written
    stream = [token for ids in lists for token in [*(ids or []), 0]]
    assert read_token_stream(shard_dir) == stream + [0] * (-len(stream) % 16)
    assert read_all_sequences(shard_dir).ravel().tolist()[:160] != stream[:160]
    assert manifest.n_tokens.sum() == len(stream)


def test_manifest_matches_fixed_stride_shard_files(written):
    shard_dir, manifest = written
    assert sorted(manifest.n_sequences)[1:] == [50] * (len(manifest) - 1)
    for shard in manifest.itertuples():
        content = (shard_dir / shard.file_name).read_bytes()
        assert len(content) == shard.n_bytes == shard.n_sequences * 16 * 2
        assert shard.first_slot == 50 * shard.shard
        assert shard.sha256 == hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("slot", [1, 49, 50, 1234])
def test_reading_resumes_at_any_slot(written, slot):
    shard_dir, _ = written
    assert next(read_sequences(str(shard_dir), slot))[0] == slot
    np.testing.assert_array_equal(
        read_all_sequences(shard_dir, slot), read_all_sequences(shard_dir)[slot:]
    )


def test_spans_reconstruct_every_document(spark, lists, tmp_path):
    doc_ids = [None, *(f"doc {i}" for i in range(1, len(lists)))]
    docs = spark.createDataFrame(
        list(zip(doc_ids, lists)), "slot string, ids array<int>"
    )
    write_shards(docs, str(tmp_path), 60_000, doc_id="slot", **SMALL_SHARD_OPTIONS)
    sequences = read_all_sequences(tmp_path)
    tokens_by_doc = {doc_id: [] for doc_id in doc_ids}
    for span in (
        spark.read.parquet(str(tmp_path / SPANS_FOLDER)).sort("start").collect()
    ):
        assert (
            span.start == len(tokens_by_doc[span.doc_id])
            and 0 < span.length <= 16 - span.offset
        )
        tokens_by_doc[span.doc_id] += sequences[span.slot, span.offset :][
            : span.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: [*(ids or []), 0] for doc_id, ids in zip(doc_ids, lists)
    }


@pytest.mark.parametrize("passes", [1, 5])
def test_output_is_independent_of_pass_count(spark, lists, written, tmp_path, passes):
    docs = spark.createDataFrame([(ids,) for ids in lists], "ids array<int>")
    manifest = collect_to_pandas(
        write_shards(docs, str(tmp_path), 60_000, passes=passes, **SMALL_SHARD_OPTIONS)
    )
    assert sorted(manifest.values.tolist()) == sorted(written[1].values.tolist())


def test_empty_input_writes_no_spans(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, ids binary")
    write_shards(docs, str(tmp_path), 10, doc_id="doc_id", **SMALL_SHARD_OPTIONS)
    assert spark.read.parquet(str(tmp_path / SPANS_FOLDER)).collect() == []


def test_large_vocabulary_uses_four_byte_ids_and_truncation_is_detected(
    spark, tmp_path
):
    docs = spark.createDataFrame([([70_000, 1],)], "ids array<int>")
    assert (
        write_shards(docs, str(tmp_path), 100_000, **SMALL_SHARD_OPTIONS)
        .first()
        .n_bytes
        == 64
    )
    assert read_token_stream(tmp_path)[:3] == [70_000, 1, 0]
    (tmp_path / shard_file_name(0)).write_bytes(bytes(60))
    with pytest.raises(SourceError, match="wrong size"):
        read_all_sequences(tmp_path)


def test_empty_input_writes_layout_that_cannot_be_overwritten(spark, tmp_path):
    docs = spark.createDataFrame([], "ids binary")
    assert write_shards(docs, str(tmp_path), 10, **SMALL_SHARD_OPTIONS).collect() == []
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(SourceError, match="not empty"):
        write_shards(docs, str(tmp_path), 10, **SMALL_SHARD_OPTIONS)


@pytest.mark.parametrize("bad_id", [None, 10])
def test_invalid_token_id_raises_and_leaves_no_readable_output(spark, tmp_path, bad_id):
    docs = spark.createDataFrame([([1, bad_id],)], "ids array<int>")
    with pytest.raises(PySparkException, match="null or not below 10"):
        write_shards(docs, str(tmp_path), 10, **SMALL_SHARD_OPTIONS)
    with pytest.raises(SourceError, match="no finished"):
        ShardLayout.read(str(tmp_path))


def test_training_shards_job_matches_reference_on_sample_data(
    spark, sample_dir, sample_documents, libraries, tmp_path
):
    jobs.training_shards(spark, sample_dir, str(tmp_path))
    tokenizer = libraries[BYTE_TOKENIZER]
    stream = [
        i
        for text in sample_documents.text
        for i in [*reference_token_ids(tokenizer, text), 50256]
    ]
    assert read_token_stream(tmp_path) == stream + [50256] * (-len(stream) % 2048)
