import math
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from sparkcurves.errors import ColumnError
from sparkcurves.llm import jobs, neighbours
from sparkcurves.llm.dimension_scan import TopKScanner, Vectors, prune_candidates
from sparkcurves.llm.inverted_lists import Quantizer, Shard, fit_kmeans
from sparkcurves.llm.neighbours import PRUNING_MARGIN, VectorIndex, recall
from sparkcurves.llm.sampling import bounded_sample
from tests.support.frames import assert_rows_equal, collect_to_pandas

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    vectors: dict[int, np.ndarray], query_ids, k: int = 10
) -> pd.DataFrame:
    """Return the exact k nearest neighbours of each query by comparing it with every vector."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - vectors[query_id], axis=1)
        nearest = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[i], distances[i]) for rank, i in enumerate(nearest, 1)
        ]
    return pd.DataFrame(rows, columns=["query_id", "rank", "vec_id", "score"])


@pytest.fixture(scope="module")
def clustered() -> dict[int, np.ndarray]:
    """Return clustered vectors, a third of which are duplicates of a single vector."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 3, (30, 40))[rng.integers(0, 30, 1800)]
    vectors += rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    return dict(enumerate(vectors))


def test_search_handles_skewed_lists_and_ties(spark, at_scale, clustered):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in clustered.items()], SCHEMA)
    index = VectorIndex.build(df, sample_size=900, list_size=15, shard_size=100)
    queries = df.where("vec_id % 20 = 0")
    assert index.region_sizes.sum() == len(clustered)
    assert index.quantizer.n_probes < len(index.region_sizes) / 4

    exact = index.search_exactly(queries)
    assert_rows_equal(
        exact,
        brute_force_knn(clustered, range(0, 1800, 20)),
        ["query_id", "rank"],
        rtol=1e-12,
    )
    assert recall(index.search(queries), exact) >= 0.95


def test_shuffled_entry_count_is_independent_of_query_count(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "id AS vec_id", "array(sin(id), cos(7 * id)) AS embedding"
    )
    index = VectorIndex.build(df, shard_size=1000)
    shuffled_counts = []

    def count_and_repartition(routed_df, key):
        shuffled_counts.append(routed_df.where("is_query = 0").count())
        return routed_df.repartition(key)

    monkeypatch.setattr(neighbours, "spread", count_and_repartition)
    assert [index.search(queries).count() for queries in (df.limit(1), df)] == [
        10,
        30_000,
    ]
    assert shuffled_counts == [3000] * 4


def test_list_count_scales_with_table_size_at_fixed_sample_size(spark):
    def count_lists(n_rows: int) -> int:
        df = spark.range(n_rows).selectExpr(
            "id AS vec_id", "array(cos(id), id % 7) AS embedding"
        )
        entries = VectorIndex.build(df, sample_size=64, list_size=50).entries
        return entries.select("shard", "region", "list_no").distinct().count()

    assert count_lists(500) < 15 and count_lists(5000) > 90


def test_skips_lists_outside_search_radius(monkeypatch):
    vectors = np.random.default_rng(6).random((4000, 2))
    visited = []
    original_visit = TopKScanner.visit
    monkeypatch.setattr(
        TopKScanner,
        "visit",
        lambda *args: visited.extend(args[1]) or original_visit(*args),
    )
    quantizer = Quantizer.fit(vectors[:16], 1, 0.98)
    ids = np.arange(4000)
    entries = quantizer.rotated(ids, vectors)
    unbounded = np.full(50, np.inf)
    shard = Shard(quantizer, entries, np.zeros_like(ids), fit_kmeans(vectors, 80)[1])
    result = shard.search(entries.take(slice(50)), unbounded, unbounded, 10, math.inf)
    assert (
        result.ids.tolist()
        == brute_force_knn(dict(enumerate(vectors)), range(50)).vec_id.tolist()
    )
    assert len(visited) < 50 * 8


def test_rejects_mismatched_dimensions(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0]), (3, [1.0])], SCHEMA)
    with pytest.raises(ColumnError, match="1 to 2"):
        VectorIndex.build(df)
    with pytest.raises(ColumnError, match="length 1"):
        VectorIndex.build(df.where("vec_id < 3")).search(df.where("vec_id = 3"))


def test_prunes_distant_candidates_early_and_keeps_true_neighbours():
    vectors = np.random.default_rng(4).normal(size=(2000, 128))
    vectors[1:101] = vectors[0] + 0.3 * vectors[1:101]
    blocks = np.split(vectors, 8, axis=1)
    radius = np.array([0.4 * math.sqrt(128)])
    query = Vectors(np.zeros(1, int), vectors[:1], [block[:1] for block in blocks])
    # Set the later blocks equal to the query's so that only the first two can prune a candidate.
    masked_blocks = blocks[:2] + [
        block[:1].repeat(2000, axis=0) for block in blocks[2:]
    ]
    candidates = Vectors(np.arange(2000), vectors, masked_blocks)
    _, remaining = prune_candidates(
        query, radius, candidates, slice(0, 2000), PRUNING_MARGIN
    )
    assert remaining.tolist() == list(range(101))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1.0, 0.0],
        5: [3e30, 1e-30],
    }
    invalid = [None, [], [0.0, -0.0], [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [*valid.items(), (2, valid[2]), (None, [1.0, 1.0]), *enumerate(invalid, 10)]
    df = spark.createDataFrame(rows, "`my.id` int, v array<double>")
    df = df.selectExpr("*", "'x' AS id", "'x' AS vector", "'x' AS list_no")
    result = VectorIndex.build(df, "my.id", "v").search(df, "my.id", "v")
    assert_rows_equal(
        result, brute_force_knn(valid, valid), ["query_id", "rank"], rtol=1e-12
    )


def test_loaded_index_probes_lists_until_it_has_k_candidates(spark, tmp_path):
    vectors = np.random.default_rng(5).normal(size=(200, 3))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    VectorIndex.build(df).save(str(tmp_path))
    index = VectorIndex.load(spark, str(tmp_path))
    assert index.search(df.limit(2), k=150, n_probes=1).count() == 300


def test_empty_index_returns_no_results(spark):
    queries = spark.createDataFrame([(0, [1.0])], SCHEMA)
    result = VectorIndex.build(queries.limit(0)).search(queries)
    assert (result.columns, result.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_sample_is_bounded_and_independent_of_row_order(spark):
    df = spark.range(5000)
    sample = bounded_sample(df, "id", 500).collect()
    assert 400 < len(sample) <= 500
    assert sample == bounded_sample(df.repartition(3), "id", 500).collect()


def test_job_has_high_recall_and_exact_distances(spark):
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    df = pd.read_parquet(data_dir / "embeddings.parquet")
    exact = brute_force_knn(
        dict(zip(df.vec_id, df.embedding)), df.vec_id[df.vec_id % 100 == 0]
    )
    result = collect_to_pandas(jobs.nearest_embeddings(spark, str(data_dir)))
    matched = exact.merge(result, on=["query_id", "vec_id"])
    assert len(result) == len(exact) and len(matched) >= 0.93 * len(exact)
    np.testing.assert_allclose(matched.score_x, matched.score_y, rtol=1e-14)
