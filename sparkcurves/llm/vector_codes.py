"""Product quantization: compress vectors to one byte per subspace, training on the full dataset.

Components are scaled and floored to fixed-point integers, so sums and distances are exact, and the
codes do not depend on partitioning or task retries. Each k-means iteration reassigns every
subvector to its nearest centroid, searching from its previous cluster (see ``balls``), and
materializes the result for the next iteration. The vectors are never shuffled; each task emits only
its partial sums per centroid.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkcurves.errors import ColumnError
from sparkcurves.functions.columns import ColumnOrName, typed_literal, quoted
from sparkcurves.llm.balls import CodebookIndex
from sparkcurves.llm.blocks import block_slices, pack_binary, unpack_binary
from sparkcurves.workspace import materialize

NUM_SUBSPACES = 4
CODEBOOK_SIZE = 256
TRAINING_ITERATIONS = 4
FIXED_POINT_SCALE = 1024

_COMPONENTS_PER_BLOCK = 1 << 21
_MAX_LONG = 2**63 - 1
_ENCODED_SCHEMA = "packed binary, code binary, error long"
_CODEBOOK_SCHEMA = "entries array<array<array<long>>>, scale long"


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids ``entries[subspace, centroid, component]``, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int = FIXED_POINT_SCALE

    def encode(
        self,
        df: DataFrame,
        vector_col: str = "embedding",
        keep: Sequence[str] = ("vec_id",),
    ) -> DataFrame:
        """Encode new vectors in one pass, with the rules and columns of ``compress_vectors``."""
        return _select_output_columns(
            self._assigned(
                _select_valid_vectors(df, vector_col, keep), np.dtype(np.int64)
            )
        )

    def decoded(self, code_col: ColumnOrName = "code") -> Column:
        """Reconstruct a vector from its code, using the midpoint of each quantization step."""
        midpoints = (self.entries + 0.5) / self.scale

        def decode_subvector(subspace: int) -> Column:
            centroid_id = F.conv(
                F.hex(F.substring(code_col, subspace + 1, 1)), 16, 10
            ).cast("int")
            return F.get(
                typed_literal(midpoints[subspace].tolist(), "array<array<double>>"),
                centroid_id,
            )

        return F.concat(*map(decode_subvector, range(len(midpoints))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks as a single-row Parquet table."""
        row = self.entries.tolist(), self.scale
        spark.createDataFrame([row], _CODEBOOK_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read saved codebooks."""
        centroids, scale = spark.read.parquet(path).first()
        return cls(np.array(centroids, np.int64), scale)

    def _assigned(self, df: DataFrame, storage_dtype: np.dtype) -> DataFrame:
        """Assign each row to its nearest centroids, warm-starting from its ``code`` if present."""
        n_subspaces = len(self.entries)
        is_first_pass = "vector" in df.columns

        def assign_centroids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            indexes = None
            for block in _iter_blocks(batches):
                if is_first_pass:
                    subvectors = self._parts_of(block["vector"])
                    start_codes = np.zeros((len(block), n_subspaces), np.uint8)
                else:
                    subvectors, start_codes = _unpack_vectors(block, storage_dtype)
                indexes = indexes or [
                    CodebookIndex(centroids) for centroids in self.entries
                ]
                assignments = [
                    index.assign(subvectors[:, i], start_codes[:, i])
                    for i, index in enumerate(indexes)
                ]
                encoded_columns = {
                    "packed": _pack_rows(subvectors.astype(storage_dtype)),
                    "code": _pack_rows(
                        np.column_stack(
                            [assignment.entries for assignment in assignments]
                        )
                    ),
                    "error": sum(assignment.errors for assignment in assignments),
                }
                yield pa.record_batch({"kept": block["kept"]} | encoded_columns)

        schema = StructType([df.schema["kept"], *StructType.fromDDL(_ENCODED_SCHEMA)])
        return df.mapInArrow(assign_centroids, schema)

    def _parts_of(self, vectors: pa.Array) -> np.ndarray:
        dimension = self.entries[:, :1].size
        if pc.any(pc.not_equal(pc.list_value_length(vectors), dimension)).as_py():
            raise ColumnError(f"these codebooks are for vectors of length {dimension}")
        components = vectors.flatten().to_numpy()
        _check_overflow(np.abs(components).max() * self.scale, dimension)
        return _quantize(components, self.scale).reshape(
            len(vectors), len(self.entries), -1
        )

    def _recentred(self, encoded_df: DataFrame, storage_dtype: np.dtype) -> Self:
        """Update the centroid of each non-empty cluster to the floored mean of its subvectors."""
        n_subspaces, n_centroids, subvector_dim = self.entries.shape
        shape = n_subspaces, n_centroids, subvector_dim + 1

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape, np.int64).ravel()
            for block in _iter_blocks(batches):
                subvectors, codes = _unpack_vectors(block, storage_dtype)
                offsets = (np.arange(n_subspaces) * n_centroids + codes) * (
                    subvector_dim + 1
                )
                np.add.at(
                    sums,
                    (offsets[..., None] + np.arange(subvector_dim)).ravel(),
                    subvectors.ravel(),
                )
                np.add.at(sums, offsets.ravel() + subvector_dim, 1)
            yield pa.record_batch(
                {"slot": np.flatnonzero(sums), "total": sums[sums != 0]}
            )

        partial_sums_df = encoded_df.select("packed", "code").mapInArrow(
            compute_partial_sums, "slot long, total long"
        )
        totals = (
            partial_sums_df.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
        )
        sums = np.zeros(shape, np.int64)
        sums.flat[totals["slot"].to_numpy()] = totals["total"].to_numpy()
        means = sums[..., :-1] // np.maximum(sums[..., -1:], 1)
        counts = sums[..., -1:]
        return Codebooks(np.where(counts > 0, means, self.entries), self.scale)


class CompressedVectors(NamedTuple):
    """The encoded vectors and the codebooks needed to decode them."""

    codes: DataFrame
    codebooks: Codebooks


def compress_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: Sequence[str] = (),
    parts: int = NUM_SUBSPACES,
    codebook_size: int = CODEBOOK_SIZE,
    rounds: int = TRAINING_ITERATIONS,
    scale: int = FIXED_POINT_SCALE,
) -> CompressedVectors:
    """Train one codebook per subspace on all vectors, then encode every vector.

    Rows whose vector is null or empty, or has a null or non-finite component, are dropped. All
    other rows, including duplicates, are used for training and returned. Centroids are initialized
    from the rows with the smallest ids (nulls last, ties broken by vector), so an input with fewer
    than ``codebook_size`` rows yields fewer centroids, and an empty input yields none. Distance
    ties go to the lower centroid index, and the centroid of an empty cluster is left unchanged.

    Args:
        df: A DataFrame with an id column and a numeric array column.
        id_col: The column that identifies a vector.
        vector_col: The column to compress.
        keep: Additional columns to return; others are dropped. Output columns overwrite any of
            the same name.
        parts: The number of equal, contiguous subvectors, which is also the code length in bytes.
        codebook_size: The number of centroids per codebook, at most 256.
        rounds: The number of k-means iterations before the final assignment.
        scale: The fixed-point factor that components are multiplied by before being floored.

    Returns:
        The codebooks, and a DataFrame with the id, the ``keep`` columns, the binary ``code``, and
        ``error``, the squared distance between the scaled vector and its centroids.

    Raises:
        ColumnError: The vectors differ in length, cannot be split into equal subvectors, or are so
            large that their squared distances overflow 64 bits.
    """
    if not (
        parts > 0 and 0 < codebook_size <= CODEBOOK_SIZE and rounds >= 0 and scale > 0
    ):
        raise ValueError(
            f"need parts > 0, scale > 0, rounds >= 0 and 1 to {CODEBOOK_SIZE} entries"
        )
    vectors_df = _select_valid_vectors(df, vector_col, [id_col, *keep])
    seeds, max_magnitude = _get_seeds_and_max_magnitude(
        vectors_df, F.col("kept")[id_col], parts, codebook_size
    )
    _check_overflow(max_magnitude * scale, seeds.shape[1])
    initial_centroids = _quantize(seeds, scale).reshape(
        len(seeds), parts, seeds.shape[1] // parts
    )
    codebooks = Codebooks(initial_centroids.swapaxes(0, 1), scale)
    storage_dtype = np.min_scalar_type(-int(max_magnitude * scale) - 2)
    for _ in range(rounds):
        vectors_df = materialize(
            codebooks._assigned(vectors_df, storage_dtype).drop("error")
        )
        codebooks = codebooks._recentred(vectors_df, storage_dtype)
    return CompressedVectors(
        materialize(
            _select_output_columns(codebooks._assigned(vectors_df, storage_dtype))
        ),
        codebooks,
    )


def _select_valid_vectors(
    df: DataFrame, vector_col: str, keep: Sequence[str]
) -> DataFrame:
    passthrough = F.struct(*map(quoted, dict.fromkeys(keep))).alias("kept")
    vectors_df = df.select(
        passthrough, F.col(quoted(vector_col)).cast("array<double>").alias("vector")
    )
    # array_contains returns null if there is no match and the array contains a null, which drops
    # the row. Spark orders NaN above all other values, so the array_max check rejects it.
    has_no_nulls = ~F.array_contains("vector", inf)
    return vectors_df.filter(
        has_no_nulls & (F.array_min("vector") > -inf) & (F.array_max("vector") < inf)
    )


def _get_seeds_and_max_magnitude(
    valid_df: DataFrame, id_col: Column, parts: int, codebook_size: int
) -> tuple[np.ndarray, float]:
    """Return the vectors with the smallest ids, and the maximum absolute value of any component.

    The minimum ids of a few hash buckets give an upper bound on the seed ids. Filtering on that
    bound avoids having every task send its own top-k vectors.
    """
    dimension = F.size("vector")
    magnitude = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    bucket_stats = (
        valid_df.groupBy(F.pmod(F.hash(id_col), F.lit(4 * codebook_size)))
        .agg(F.min(id_col), F.min(dimension), F.max(dimension), F.max(magnitude))
        .collect()
    )
    if not bucket_stats:
        return np.zeros((0, 0)), 0.0
    _, min_ids, min_dims, max_dims, magnitudes = zip(*bucket_stats)
    if min(min_dims) != max(max_dims) or max(max_dims) % parts:
        raise ColumnError(
            f"vectors must have one length that is a multiple of {parts}, "
            f"but have {min(min_dims)} to {max(max_dims)} components"
        )
    min_ids = sorted(min_id for min_id in min_ids if min_id is not None)
    if len(min_ids) >= codebook_size:
        valid_df = valid_df.filter(id_col <= min_ids[codebook_size - 1])
    seeds = (
        valid_df.orderBy(id_col.asc_nulls_last(), "vector")
        .select("vector")
        .take(codebook_size)
    )
    return np.array([seed.vector for seed in seeds]), max(magnitudes)


def _check_overflow(max_magnitude: float, dimension: int) -> None:
    """Raise if components are so large that four times a squared distance could overflow int64."""
    if max_magnitude + 1 > (_MAX_LONG / (16 * max(dimension, 1))) ** 0.5:
        raise ColumnError(
            f"a scaled component of {max_magnitude:g} is too large; choose a smaller scale"
        )


def _quantize(components: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(components * scale).astype(np.int64)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch["vector" if "vector" in batch.column_names else "packed"]
        yield from (
            batch[row_slice]
            for row_slice in block_slices(vectors, _COMPONENTS_PER_BLOCK)
        )


def _pack_rows(rows: np.ndarray) -> pa.BinaryArray:
    return pack_binary(rows.ravel(), np.arange(len(rows) + 1) * rows[0].size)


def _unpack_vectors(
    block: pa.RecordBatch, storage_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subvectors ``[row, subspace, component]`` and their codes ``[row, subspace]``."""
    codes = unpack_binary(block["code"])[0].reshape(len(block), -1)
    subvectors = unpack_binary(block["packed"])[0].view(storage_dtype).astype(np.int64)
    return subvectors.reshape(*codes.shape, -1), codes


def _select_output_columns(encoded_df: DataFrame) -> DataFrame:
    output_struct = (
        F.col("kept")
        .withField("code", F.col("code"))
        .withField("error", F.col("error"))
    )
    return encoded_df.select(output_struct.alias("kept")).select("kept.*")
