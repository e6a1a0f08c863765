"""Test product quantization against brute-force k-means over all subvector-centroid pairs."""

from hashlib import sha256
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkcurves.errors import ColumnError
from sparkcurves.llm import jobs
from sparkcurves.llm.balls import CodebookIndex
from sparkcurves.llm.vector_codes import Codebooks, compress_vectors
from tests.support.frames import assert_rows_equal

SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [None] * 8,
    [0.5] * 7 + [None],
    [nan] * 8,
    [0.0] * 7 + [inf],
    [-inf] * 8,
]


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors[:, None] - centroids) ** 2).sum(axis=2)


def expected_report(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("vec_id", kind="stable")
    fixed_point = np.floor(np.stack(pdf.embedding).astype(float) * 1024).astype(
        np.int64
    )
    codes, errors, components = [], 0, []
    for subvectors in np.split(fixed_point, 4, axis=1):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            nearest = distances(subvectors, centroids).argmin(axis=1)
            for cluster in set(nearest):
                centroids[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        codes.append(distances(subvectors, centroids).argmin(axis=1))
        errors += distances(subvectors, centroids).min(axis=1)
        components += centroids.ravel().tolist()
    report = pdf[["vec_id"]].assign(
        code=[bytes(code).hex() for code in zip(*codes)], error=errors
    )
    return report.assign(
        label_error=report.error.groupby(pdf.label, dropna=False).transform("sum"),
        codebooks_sha256=sha256(",".join(map(str, components)).encode()).hexdigest(),
    )


@settings(derandomize=True, database=None, deadline=None, max_examples=200)
@given(st.integers(0, 2**32), st.sampled_from([2, 5, 1000, 10**8]), st.integers(1, 256))
def test_index_finds_first_nearest_centroid_from_any_initial_assignment(
    seed, max_abs, n_centroids
):
    rng = np.random.default_rng(seed)
    centroids, vectors = (
        rng.integers(-max_abs, max_abs, (n, 3)) for n in (n_centroids, 300)
    )
    exact_distances = distances(vectors, centroids)
    last_nearest = n_centroids - 1 - exact_distances[:, ::-1].argmin(axis=1)
    for initial_codes in (rng.integers(0, n_centroids, 300), last_nearest):
        actual = CodebookIndex(centroids).assign(
            vectors, initial_codes.astype(np.uint8)
        )
        np.testing.assert_array_equal(
            actual[:2], [exact_distances.argmin(axis=1), exact_distances.min(axis=1)]
        )


def test_index_prunes_all_candidates_near_centroid_and_most_farther_out():
    rng = np.random.default_rng(1)
    centroids = np.array(
        [(x, y) for x in range(0, 1600, 100) for y in range(0, 1600, 100)]
    )
    initial_codes = rng.integers(0, 256, 10_000).astype(np.uint8)
    near, far = (
        centroids[initial_codes] + rng.integers(-jitter, jitter, (10_000, 2))
        for jitter in (30, 70)
    )
    assert CodebookIndex(centroids).assign(near, initial_codes).n_compared == 10_000
    assert (
        10_000
        < CodebookIndex(centroids).assign(far, initial_codes).n_compared
        < 10 * 10_000
    )


def test_job_matches_brute_force_k_means_on_sample_data(spark, sample_dir):
    expected = expected_report(pd.read_parquet(f"{sample_dir}/embeddings.parquet"))
    assert_rows_equal(jobs.embedding_codes(spark, sample_dir), expected)


@pytest.mark.parametrize("size", [1, 40, 900])
def test_job_matches_brute_force_k_means_on_edge_cases(spark, at_scale, tmp_path, size):
    rng = np.random.default_rng(size)
    vectors = rng.integers(-6, 6, (size, 8)) / 2048
    vectors[::3], vectors[5::50] = vectors[0], 0
    ids = rng.permutation(size) - 9
    labels = rng.choice([1, 1, 2, None], size)
    rows = list(zip(ids.tolist(), vectors.tolist(), labels))
    rows += [*rows[:3], (None, [40.25] * 8, None)]
    invalid_rows = [(-100, vector, 1) for vector in INVALID_EMBEDDINGS]
    df = spark.createDataFrame(rows + invalid_rows, SCHEMA).selectExpr(
        "*", "1 AS code", "2 AS kept"
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = expected_report(
        pd.DataFrame(rows, columns=["vec_id", "embedding", "label"])
    )
    assert_rows_equal(jobs.embedding_codes(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS])
def test_job_returns_no_rows_without_valid_vectors(spark, tmp_path, vectors):
    df = spark.createDataFrame([(1, vector, 1) for vector in vectors], SCHEMA)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.embedding_codes(spark, str(tmp_path)).collect() == []


def test_saved_codebooks_encode_and_decode_vectors(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(30, 6))
    rows = [
        (f"v{i:02}", vector, i, "mine") for i, vector in enumerate(vectors.tolist())
    ]
    df = spark.createDataFrame(
        rows, "`a.b` string, code array<double>, kept int, error string"
    )
    codes, codebooks = compress_vectors(
        df, "a.b", "code", ["kept", "error"], parts=3, rounds=1
    )
    assert codes.columns == ["a.b", "kept", "error", "code"]
    codebooks.save(spark, str(tmp_path / "codebooks"))
    loaded = Codebooks.load(spark, str(tmp_path / "codebooks"))
    reencoded = loaded.encode(df, "code", codes.columns[:3])
    assert sorted(reencoded.collect()) == sorted(codes.collect())
    decoded = [
        row[0] for row in codes.orderBy("kept").select(loaded.decoded()).collect()
    ]
    np.testing.assert_allclose(decoded, vectors, atol=0.5 / 1024)


@pytest.mark.parametrize(
    ("vectors", "message"),
    [
        ([[1.0] * 4, [1.0] * 8], "4 to 8"),
        ([[1.0] * 6], "multiple of 4"),
        ([[1e30] * 4], "large"),
    ],
)
def test_rejects_vectors_that_cannot_be_encoded(spark, vectors, message):
    with pytest.raises(ColumnError, match=message):
        compress_vectors(
            spark.createDataFrame([(1, vector, 1) for vector in vectors], SCHEMA)
        )
