"""Approximate Euclidean nearest-neighbour search on an inverted file (IVF) of rotated vectors.

The regions from ``inverted_lists`` are concatenated and split into *shards* of bounded size, so a
large region spans several shards. Each task loads one shard and streams, in blocks, the queries
that probe any of its regions, so index entries are never replicated, however many queries there
are. Search runs in two passes. The first scans a shard of the query's nearest region to obtain a
search radius. The second scans its remaining shards, where ``dimension_scan`` prunes candidates
that are unlikely to lie within that radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcurves.errors import ColumnError
from sparkcurves.functions.columns import typed_literal, quoted
from sparkcurves.llm.arrays import (
    mix64,
    lengths_to_offsets,
    run_offsets,
    run_start_mask,
    spans,
)
from sparkcurves.llm.blocks import to_list_array
from sparkcurves.llm.dimension_scan import Vectors, squared_distances
from sparkcurves.llm.inverted_lists import NUM_NEIGHBOURS, Quantizer, Shard, fit_kmeans
from sparkcurves.llm.sampling import bounded_sample
from sparkcurves.workspace import materialize, spread

SAMPLE_SIZE = 16_384
TARGET_RECALL = 0.98
# How far a partial distance may exceed its expected value. Taken from the pruning method's paper.
PRUNING_MARGIN = 2.1
VECTORS_PER_LIST = 512
VECTORS_PER_SHARD = 32_768

_ROWS_PER_BLOCK = 1024
_LAYOUT_SCHEMA = (
    "rotation array<array<double>>, centroids array<array<double>>, n_probes int, "
    "region_sizes array<long>, shard_size long"
)
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An IVF index whose ``entries`` hold each valid vector with its shard, region and list.

    A row is valid if its id is not null and its vector is not null, not all zero, and has no null
    or non-finite components. Invalid rows are skipped in both indexing and search, and an empty
    index returns no matches. Rows are deduplicated by id, keeping the greatest vector, and other
    columns are ignored. Valid vectors of different dimensions raise a ``ColumnError``.
    """

    quantizer: Quantizer
    entries: DataFrame
    region_sizes: np.ndarray
    shard_size: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        row_id: str = "vec_id",
        vector: str = "embedding",
        sample_size: int = SAMPLE_SIZE,
        target_recall: float = TARGET_RECALL,
        list_size: int = VECTORS_PER_LIST,
        shard_size: int = VECTORS_PER_SHARD,
    ) -> Self:
        """Build an index over all valid rows.

        Args:
            rows: A DataFrame with an integer id column and a numeric array column.
            row_id: The vector id column.
            vector: The vector column to index.
            sample_size: The maximum number of vectors used to fit the regions. Each region needs
                sixteen.
            target_recall: The fraction of true neighbours that the probed regions should contain,
                measured on the sample.
            list_size: The target mean size of the inverted lists within a region.
            shard_size: The approximate number of vectors that a task loads at once.
        """
        valid_df = _select_valid_vectors(rows, row_id, vector)
        dimension, n_vectors = _get_dimension_and_count(valid_df)
        vectors_df = _deduplicate_by_id(valid_df)
        sample = bounded_sample(vectors_df, "id", sample_size, n_vectors).toArrow()[
            "vector"
        ]
        train_vectors = (
            _to_matrix(sample) if len(sample) else np.zeros((1, dimension or 1))
        )
        quantizer = Quantizer.fit(train_vectors, n_vectors, target_recall)

        schema = f"{vectors_df.schema.toDDL()}, region long"
        assigned_df = materialize(
            vectors_df.mapInArrow(partial(_assign_regions, quantizer), schema)
        )
        region_sizes = np.zeros(len(quantizer.centroids), np.int64)
        for region, count in assigned_df.groupBy("region").count().collect():
            region_sizes[region] = count
        region_start, region_size = (
            F.get(
                typed_literal(values.tolist(), "array<long>"),
                F.col("region").cast("int"),
            )
            for values in (lengths_to_offsets(region_sizes), region_sizes)
        )
        shard = F.floor(
            (region_start + F.pmod(F.xxhash64("id"), region_size)) / shard_size
        )
        shard_groups = spread(assigned_df.withColumn("shard", shard), "shard").groupBy(
            "shard"
        )
        schema += ", shard long, list_no long"
        entries_df = materialize(
            shard_groups.applyInArrow(
                lambda table: _assign_lists(table, list_size), schema
            )
        )
        return cls(quantizer, entries_df, region_sizes, shard_size)

    def save(self, folder: str) -> None:
        """Write the entries, quantizer and shard layout to ``folder`` as Parquet."""
        self.entries.write.parquet(f"{folder}/entries")
        quantizer_params = (
            self.quantizer.rotation,
            self.quantizer.centroids,
            self.quantizer.n_probes,
        )
        row = [
            np.asarray(value).tolist()
            for value in (*quantizer_params, self.region_sizes, self.shard_size)
        ]
        layout_df = self.entries.sparkSession.createDataFrame([row], _LAYOUT_SCHEMA)
        layout_df.coalesce(1).write.parquet(f"{folder}/quantizer")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by ``save``."""
        layout = spark.read.parquet(f"{folder}/quantizer").first()
        rotation, centroids, n_probes, region_sizes, shard_size = layout
        quantizer = Quantizer(np.array(rotation), np.array(centroids), n_probes)
        return cls(
            quantizer,
            spark.read.parquet(f"{folder}/entries"),
            np.array(region_sizes),
            shard_size,
        )

    def search(
        self,
        queries_df: DataFrame,
        row_id: str = "vec_id",
        vector: str = "embedding",
        k: int = NUM_NEIGHBOURS,
        n_probes: int | None = None,
        margin: float = PRUNING_MARGIN,
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours for each valid query.

        The entry with the same id as the query is excluded, and ties go to the smaller id.

        Args:
            queries_df: A DataFrame with an integer id column and a numeric array column.
            row_id: The query id column.
            vector: The query vector column.
            k: The number of neighbours per query.
            n_probes: The number of regions to probe per query. Defaults to the value tuned on the
                sample. More regions are probed if these contain too few candidates.
            margin: The pruning margin; see ``dimension_scan.scan``.

        Returns:
            ``query_id``, a one-based ``rank``, ``vec_id``, and ``score``, the exact distance
            between the original vectors.
        """
        if k < 1:
            raise ValueError("k must be positive")
        valid_df = _select_valid_vectors(queries_df, row_id, vector)
        if not self.region_sizes.any():
            return _rank_top_k(
                valid_df.sparkSession.createDataFrame([], _MATCH_SCHEMA), k
            )
        if (dimension := _get_dimension_and_count(valid_df)[0]) not in (
            None,
            len(self.quantizer.rotation),
        ):
            raise ColumnError(
                f"the index has other vectors than the queries of length {dimension}"
            )

        centroids = self.quantizer.centroids
        n_probes = n_probes or self.quantizer.n_probes
        route = partial(
            _route_queries, centroids, self.region_sizes, self.shard_size, n_probes, k
        )
        schema = (
            f"{valid_df.schema.toDDL()}, horizon double, home long, shards array<long>"
        )
        routed_df = materialize(_deduplicate_by_id(valid_df).mapInArrow(route, schema))
        initial_probes_df = routed_df.withColumns(
            {"shard": F.col("home"), "radius": F.lit(math.inf)}
        )
        initial_matches_df = materialize(
            _rank_top_k(self._scan_shards(initial_probes_df, k, margin), k)
        )
        radii_df = initial_matches_df.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score"
        )
        remaining_probes_df = (
            routed_df.join(radii_df, "id", "left")
            .withColumn("radius", F.coalesce("score", F.lit(math.inf)))
            .withColumn("shard", F.explode(F.array_remove("shards", F.col("home"))))
        )
        return _rank_top_k(
            initial_matches_df.drop("rank").union(
                self._scan_shards(remaining_probes_df, k, margin)
            ),
            k,
        )

    def search_exactly(self, queries_df: DataFrame, **options) -> DataFrame:
        """Run ``search`` over all regions without pruning, as ground truth for ``recall``."""
        return self.search(
            queries_df, n_probes=len(self.region_sizes), margin=math.inf, **options
        )

    def _scan_shards(self, probes_df: DataFrame, k: int, margin: float) -> DataFrame:
        """Co-partition entries and queries by shard, sort entries first, and scan each shard."""
        queries_df = probes_df.select(
            "shard", "id", F.col("vector").alias("query"), "horizon", "radius"
        )
        combined_df = self.entries.unionByName(queries_df, allowMissingColumns=True)
        return (
            spread(
                combined_df.withColumn("is_query", F.isnotnull("query").cast("int")),
                "shard",
            )
            .sortWithinPartitions("shard", "is_query", "id")
            .mapInArrow(partial(_scan, self.quantizer, k, margin), _MATCH_SCHEMA)
        )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of ``exact_df`` neighbours in ``approx_df``, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(join_keys).join(
        approx_df.select(*join_keys, "rank"), join_keys, "left"
    )
    n_exact, n_found = joined_df.agg(F.count("*"), F.count("rank")).first()
    return n_found / n_exact if n_exact else 1.0


def _select_valid_vectors(rows: DataFrame, row_id: str, vector: str) -> DataFrame:
    """Select the ``id`` and ``vector`` of each valid row.

    Float vectors are not widened, which halves storage and shuffle size. Tasks compute in doubles.
    """
    id_col = F.col(quoted(row_id)).cast("long").alias("id")
    vectors_df = rows.select(id_col, F.col(quoted(vector)).alias("vector"))
    if dict(vectors_df.dtypes)["vector"] != "array<float>":
        vectors_df = vectors_df.withColumn(
            "vector", F.col("vector").cast("array<double>")
        )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors_df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda v: v != 0)
    )


def _get_dimension_and_count(vectors_df: DataFrame) -> tuple[int | None, int]:
    """Return the vector dimension and row count, raising ``ColumnError`` if dimensions differ."""
    dimension = F.size("vector")
    min_dim, max_dim, n_vectors = vectors_df.agg(
        F.min(dimension), F.max(dimension), F.count("*")
    ).first()
    if min_dim != max_dim:
        raise ColumnError(
            f"vectors must have one length, but have {min_dim} to {max_dim} numbers"
        )
    return max_dim, n_vectors


def _deduplicate_by_id(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(float).reshape(len(lists), -1)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            yield batch.slice(start, _ROWS_PER_BLOCK)


def _assign_regions(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        regions = squared_distances(
            _to_matrix(block["vector"]), quantizer.centroids
        ).argmin(axis=1)
        yield block.append_column("region", regions)


def _assign_lists(shard: pa.Table, list_size: int) -> pa.Table:
    shard = shard.sort_by([("region", "ascending"), ("id", "ascending")])
    region_vectors = np.split(
        _to_matrix(shard["vector"]), run_offsets(shard["region"].to_numpy())[1:-1]
    )
    list_ids = [
        fit_kmeans(vectors, math.ceil(len(vectors) / list_size))[1]
        for vectors in region_vectors
    ]
    return shard.append_column("list_no", pa.array(np.concatenate(list_ids)))


def _route_queries(
    centroids: np.ndarray,
    sizes: np.ndarray,
    shard_size: int,
    n_probes: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each query's ``shards`` to probe, the ``home`` shard to scan first, and its ``horizon``.

    ``horizon`` is a squared-distance cutoff midway between the centroid of the last probed region
    and that of the next nearest region.
    """
    centroids = centroids[sizes > 0]
    offsets = lengths_to_offsets(sizes[sizes > 0])
    sizes = np.diff(offsets)
    first_shards = offsets[:-1] // shard_size
    n_shards = (offsets[1:] - 1) // shard_size + 1 - first_shards
    for block in _iter_blocks(batches):
        distances = squared_distances(_to_matrix(block["vector"]), centroids)
        order = distances.argsort(axis=1)
        n_insufficient = (sizes[order].cumsum(axis=1) <= k).sum(axis=1, keepdims=True)
        n_probed = np.minimum(np.maximum(n_insufficient + 1, n_probes), len(sizes))
        sorted_distances = np.c_[
            np.take_along_axis(distances, order, axis=1), np.full(len(block), np.inf)
        ]
        cutoffs = np.take_along_axis(sorted_distances, n_probed - [1, 0], axis=1).mean(
            axis=1
        )

        query_idx, regions = np.nonzero(distances <= cutoffs[:, None])
        shards = spans(first_shards[regions], n_shards[regions])
        query_idx = query_idx.repeat(n_shards[regions])
        id_hashes = mix64(block["id"].to_numpy()).view(np.int64)
        is_distinct = run_start_mask(query_idx, shards)
        nearest_regions = order[:, 0]
        routing = {
            "horizon": cutoffs,
            "home": first_shards[nearest_regions]
            + id_hashes % n_shards[nearest_regions],
            "shards": to_list_array(
                shards[is_distinct], run_offsets(query_idx[is_distinct])
            ),
        }
        yield pa.record_batch({"id": block["id"], "vector": block["vector"]} | routing)


def _scan(
    quantizer: Quantizer, k: int, margin: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            is_query = batch["is_query"].to_numpy()
            for start, end in pairwise(run_offsets(shard_ids, is_query)):
                yield (shard_ids[start], is_query[start]), batch[start:end]

    def rotate_vectors(rows: pa.Table | pa.RecordBatch, column: str) -> Vectors:
        return quantizer.rotated(rows["id"].to_numpy(), _to_matrix(rows[column]))

    shard = loaded_shard_id = None
    for (shard_id, is_query), group in groupby(iter_keyed_slices(), itemgetter(0)):
        slices = map(itemgetter(1), group)
        if not is_query:
            entries = pa.Table.from_batches(slices)
            loaded_shard_id = shard_id
            assignments = entries["region"].to_numpy(), entries["list_no"].to_numpy()
            shard = Shard(quantizer, rotate_vectors(entries, "vector"), *assignments)
        elif shard_id == loaded_shard_id:
            for block in _iter_blocks(slices):
                bounds = block["horizon"].to_numpy(), block["radius"].to_numpy()
                query_idx, *match_columns = shard.search(
                    rotate_vectors(block, "query"), *bounds, k, margin
                )
                columns = [block["id"].take(query_idx), *match_columns]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )
