"""Write token ids in training order as binary shards designed for sequential reads.

The documents' ids are concatenated into one stream and split into fixed-length sequences. A keyed
permutation computes each sequence's slot (its position in training order), so shuffling a corpus
requires neither a random sort nor a global ranking. Each slot range is stored as one headerless
file, so a reader can resume from any slot with a single seek.
"""

import hashlib
import json
import math
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcurves.errors import SourceError
from sparkcurves.functions.columns import quoted
from sparkcurves.llm.arrays import mix64, lengths_to_offsets
from sparkcurves.llm.blocks import to_list_array, block_slices
from sparkcurves.llm.bpe import unpack_ids
from sparkcurves.sources.publishing import qualify_path
from sparkcurves.workspace import materialize, shuffle_cleanup, get_shuffle_partitions

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 8192
WRITE_PASSES = 2
LAYOUT_FILE = "layout.json"
MANIFEST_FOLDER = "manifest"
SPANS_FOLDER = "spans"

_FEISTEL_ROUNDS = 6
_CHUNK_BYTES = 4 << 20
# Token ids compress poorly with Spark's LZ4, so they are stored and shuffled as Zstandard frames.
_STORED_LEVEL, _SHUFFLED_LEVEL = 7, 3
_CHUNK_SCHEMA = (
    "stream int, start long, n_tokens long, frame binary, lengths array<int>"
)
_SPAN_SCHEMA = "start long, length long, slot long, offset long"
_FRAGMENT_SCHEMA = "slot long, offset int, n_tokens int, frame binary"
_MANIFEST_SCHEMA = (
    "shard long, file_name string, first_slot long, n_sequences long, n_tokens long, "
    "n_bytes long, sha256 string"
)


class FeistelPermutation:
    """A keyed permutation of ``range(size)``, implemented as a Feistel network with cycle-walking.

    The network's domain is ``size`` rounded up to a power of four. Out-of-range values are permuted
    again until they are in range, which takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half = np.uint64(max(math.ceil((size - 1).bit_length() / 2), 1))
        digest = hashlib.shake_256(key.encode()).digest(8 * _FEISTEL_ROUNDS)
        self._round_keys = np.frombuffer(digest, "<u8")

    def slots(self, sequences: np.ndarray) -> np.ndarray:
        """Map sequence indices to slots."""
        return self._walk(sequences, self._round_keys)

    def sequences(self, slots: np.ndarray) -> np.ndarray:
        """Map slots to sequence indices, to trace a training batch back to the corpus."""
        return self._walk(slots, self._round_keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(values, np.int64).view(np.uint64)
        if np.any(values >= self._size):
            raise ValueError(f"only the numbers below {self._size} are permuted")
        mask = (np.uint64(1) << self._half) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & mask)
            values[pending] = (right << self._half) | left
            pending = pending[values[pending] >= self._size]
        return values.view(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata required to read a folder of shards."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    separator: int
    key: str

    @classmethod
    def read(cls, folder: str) -> Self:
        """Read the layout file. It is written last, so it is missing after an incomplete write."""
        fs, path = _resolve_filesystem(folder)
        try:
            with fs.open_input_stream(f"{path}/{LAYOUT_FILE}") as layout_file:
                return cls(**json.loads(layout_file.read()))
        except FileNotFoundError as exc:
            raise SourceError(f"{folder} holds no finished set of shards") from exc

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        return FeistelPermutation(self.n_sequences, self.key)


def shard_file_name(shard: int) -> str:
    """Return the file name for a shard index."""
    return f"shard-{shard:08d}.bin"


def write_shards(
    docs: DataFrame,
    folder: str,
    vocabulary_size: int,
    separator: int,
    key: str,
    ids: str = "ids",
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    doc_id: str | None = None,
    passes: int = WRITE_PASSES,
) -> DataFrame:
    """Write the token ids of all documents to ``folder`` as sequences shuffled by ``key``.

    Documents are concatenated in input order, each followed by ``separator``, which also pads the
    last sequence. A null ``ids`` value is treated as empty, duplicate rows are all written, and
    other columns are ignored. Empty input produces a layout file and no shards. Ids use two bytes
    if the vocabulary fits, otherwise four. A null or out-of-vocabulary token id fails the job.

    The token stream is materialized before global offsets are assigned, and each file is committed
    by a rename once complete, so task retries are idempotent.

    Args:
        docs: Documents with their token ids, as an array or packed.
        folder: An empty or nonexistent folder that every executor can access via ``pyarrow.fs``.
        vocabulary_size: The exclusive upper bound on token ids.
        separator: The token id appended to each document.
        key: Any string, used to seed the permutation. Different keys give different orders.
        ids: The name of the token id column.
        sequence_length: The number of tokens per sequence.
        sequences_per_shard: The number of sequences per file.
        doc_id: The name of a document id column, which may contain nulls. If set, a lineage table
            is written to ``SPANS_FOLDER``, with one row for each sequence a document overlaps:
            ``doc_id``, the span's ``start`` in the document, ``length``, ``slot`` and ``offset``.
        passes: The number of write passes. Each rereads the materialized stream, but only one
            pass's shuffle data is on executor disks at a time. Does not affect the output.

    Returns:
        The manifest, which is also saved in the folder: one row per shard with its file name, slot
        range, token count, size and SHA-256 checksum.
    """
    if min(sequence_length, sequences_per_shard, passes) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and passes must be positive"
        )
    spark = docs.sparkSession
    dtype = "<u2" if vocabulary_size <= 1 << 16 else "<u4"
    uri = qualify_path(spark, folder)
    fs, path = _resolve_filesystem(uri)
    if fs.get_file_info(FileSelector(path, allow_not_found=True)):
        raise SourceError(f"{folder} is not empty")
    fs.create_dir(path)

    tokens_df = docs.select(
        (F.col(quoted(doc_id)) if doc_id else F.lit(None).cast("byte")).alias("doc_id"),
        F.col(quoted(ids)).alias("ids"),
        F.spark_partition_id().alias("stream"),
    )
    id_type = tokens_df.schema["doc_id"].dataType.simpleString()
    schema = f"{_CHUNK_SCHEMA}, doc_ids array<{id_type}>"
    chunks_df = materialize(
        tokens_df.mapInArrow(
            lambda b: _compress_chunks(b, vocabulary_size, separator, dtype), schema
        )
    )
    # Collects only one token count per input partition.
    token_counts = dict(sorted(chunks_df.groupBy("stream").sum("n_tokens").collect()))
    *start_offsets, n_tokens = lengths_to_offsets(list(token_counts.values())).tolist()
    partition_offsets = dict(zip(token_counts, start_offsets))
    layout = ShardLayout(
        n_tokens, sequence_length, sequences_per_shard, dtype, separator, key
    )
    if doc_id:
        spans_df = chunks_df.select("stream", "start", "doc_ids", "lengths").mapInArrow(
            lambda b: _split_into_spans(b, layout, partition_offsets),
            f"doc_id {id_type}, {_SPAN_SCHEMA}",
        )
        spans_df.write.parquet(f"{folder}/{SPANS_FOLDER}")

    pass_bounds = sorted({layout.n_shards * i // passes for i in range(passes + 1)})
    manifest_df = spark.createDataFrame([], _MANIFEST_SCHEMA)
    for start, end in pairwise(pass_bounds):
        shards = range(start, end)
        manifest_df = manifest_df.union(
            _write_pass(chunks_df, partition_offsets, layout, shards, uri)
        )
    manifest_path = f"{folder}/{MANIFEST_FOLDER}"
    manifest_df.sort("shard").write.parquet(manifest_path)
    _write_file_atomically(uri, LAYOUT_FILE, json.dumps(asdict(layout)).encode())
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)


def read_sequences(
    folder: str, start_slot: int = 0, batch_size: int = 256
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(first_slot, sequences)`` batches of up to ``batch_size`` rows from ``start_slot``."""
    layout = ShardLayout.read(folder)
    slot = start_slot
    fs, path = _resolve_filesystem(folder)
    while slot < layout.n_sequences:
        shard, row = divmod(slot, layout.sequences_per_shard)
        end_slot = min((shard + 1) * layout.sequences_per_shard, layout.n_sequences)
        with fs.open_input_file(f"{path}/{shard_file_name(shard)}") as shard_file:
            if shard_file.size() != (end_slot - slot + row) * layout.stride:
                raise SourceError(
                    f"{shard_file_name(shard)} in {folder} has the wrong size"
                )
            shard_file.seek(row * layout.stride)
            while data := shard_file.read(batch_size * layout.stride):
                yield slot, np.frombuffer(data, layout.dtype).reshape(
                    -1, layout.sequence_length
                )
                slot += len(data) // layout.stride


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a URI or local folder to a filesystem and path. Maps Hadoop's `s3a` to Arrow's `s3`."""
    if ":/" not in folder:
        return LocalFileSystem(), os.path.abspath(folder)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _compress_chunks(
    batches: Iterator[pa.RecordBatch], vocabulary_size: int, separator: int, dtype: str
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's tokens as compressed chunks of whole documents."""
    codec, start = pa.Codec("zstd", _STORED_LEVEL), 0
    for batch in batches:
        for rows in block_slices(batch["ids"], _CHUNK_BYTES):
            values, offsets = unpack_ids(batch["ids"][rows])
            tokens = np.insert(values, offsets[1:], separator)
            if tokens.min() < 0 or tokens.max() >= vocabulary_size:
                raise ValueError(f"a token id is null or not below {vocabulary_size}")
            frame = codec.compress(tokens.astype(dtype), asbytes=True)
            lengths = np.diff(offsets).astype(np.int32) + 1
            yield pa.record_batch(
                {
                    "stream": batch["stream"][:1],
                    "start": [start],
                    "n_tokens": [len(tokens)],
                    "frame": [frame],
                    "lengths": to_list_array(lengths, [0, len(lengths)]),
                    "doc_ids": to_list_array(batch["doc_id"][rows], [0, len(lengths)]),
                }
            )
            start += len(tokens)


def _sequence_boundaries(global_offset: int, n_tokens: int, seq_len: int) -> np.ndarray:
    """Return the chunk-relative offsets of a chunk's start, sequence boundaries and end."""
    return np.array(
        [0, *range(seq_len - global_offset % seq_len, n_tokens, seq_len), n_tokens]
    )


def _split_into_spans(
    batches: Iterator[pa.RecordBatch],
    layout: ShardLayout,
    partition_offsets: dict[int, int],
) -> Iterator[pa.RecordBatch]:
    """Split each chunk's documents at sequence boundaries and assign each span its slot."""
    seq_len = layout.sequence_length
    permutation = layout.order
    for batch in batches:
        for partition_id, start, doc_ids, lengths in zip(*batch.columns):
            global_offset = partition_offsets[partition_id.as_py()] + start.as_py()
            doc_offsets = lengths_to_offsets(lengths.values.to_numpy())
            bounds = np.union1d(
                doc_offsets,
                _sequence_boundaries(global_offset, doc_offsets[-1], seq_len),
            )
            doc_indices = np.searchsorted(doc_offsets, bounds[:-1], "right") - 1
            sequences, offsets = np.divmod(global_offset + bounds[:-1], seq_len)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values.take(doc_indices),
                    "start": bounds[:-1] - doc_offsets[doc_indices],
                    "length": np.diff(bounds),
                    "slot": permutation.slots(sequences),
                    "offset": offsets,
                }
            )


def _decompress_tokens(row: dict, dtype: str) -> np.ndarray:
    size = row["n_tokens"] * np.dtype(dtype).itemsize
    return np.frombuffer(pa.decompress(row["frame"], size, "zstd"), dtype)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for rows in block_slices(batch["frame"]):
            yield from batch[rows].to_pylist()


def _write_pass(
    chunks_df: DataFrame,
    partition_offsets: dict[int, int],
    layout: ShardLayout,
    shards: range,
    folder: str,
) -> DataFrame:
    """Shuffle and write the tokens of the given ``shards``, and return their manifest rows."""
    spark = chunks_df.sparkSession
    # Slots are contiguous, so balanced range partitions can be computed without sampling.
    shards_per_task = math.ceil(len(shards) / get_shuffle_partitions(spark))
    partition_id = F.expr(
        f"int((slot div {layout.sequences_per_shard} - {shards.start}) div {shards_per_task})"
    )
    with shuffle_cleanup(spark):
        return materialize(
            chunks_df.drop("doc_ids", "lengths")
            .mapInArrow(
                lambda b: _split_into_fragments(b, layout, partition_offsets, shards),
                _FRAGMENT_SCHEMA,
            )
            .repartitionById(math.ceil(len(shards) / shards_per_task), partition_id)
            .sortWithinPartitions("slot", "offset")
            .mapInArrow(
                lambda b: _write_slot_range(b, layout, folder), _MANIFEST_SCHEMA
            )
        )


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch],
    layout: ShardLayout,
    partition_offsets: dict[int, int],
    shards: range,
) -> Iterator[pa.RecordBatch]:
    """Split chunks at sequence boundaries and yield the fragments in ``shards``, keyed by slot."""
    codec = pa.Codec("zstd", _SHUFFLED_LEVEL)
    seq_len = layout.sequence_length
    permutation = layout.order
    for chunk in _iter_rows(batches):
        tokens = _decompress_tokens(chunk, layout.dtype)
        global_offset = partition_offsets[chunk["stream"]] + chunk["start"]
        bounds = _sequence_boundaries(global_offset, len(tokens), seq_len)
        sequences, offsets = np.divmod(global_offset + bounds[:-1], seq_len)
        slots = permutation.slots(sequences)
        shard_ids = slots // layout.sequences_per_shard
        selected = np.flatnonzero(
            (shard_ids >= shards.start) & (shard_ids < shards.stop)
        )
        yield pa.record_batch(
            {
                "slot": slots[selected],
                "offset": offsets[selected].astype(np.int32),
                "n_tokens": np.diff(bounds)[selected].astype(np.int32),
                "frame": pa.array(
                    [
                        codec.compress(tokens[bounds[i] : bounds[i + 1]], asbytes=True)
                        for i in selected
                    ],
                    pa.binary(),
                ),
            }
        )


def _write_slot_range(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, folder: str
) -> Iterator[pa.RecordBatch]:
    """Write the shards for a slot range one at a time, and yield their manifest rows."""
    slots_per_shard = layout.sequences_per_shard
    for shard, fragments in groupby(
        _iter_rows(batches), lambda row: row["slot"] // slots_per_shard
    ):
        first_slot, n_tokens = shard * slots_per_shard, 0
        n_sequences = min(slots_per_shard, layout.n_sequences - first_slot)
        content = np.full(
            (n_sequences, layout.sequence_length), layout.separator, layout.dtype
        )
        for fragment in fragments:
            tokens = _decompress_tokens(fragment, layout.dtype)
            content[fragment["slot"] - first_slot, fragment["offset"] :][
                : len(tokens)
            ] = tokens
            n_tokens += len(tokens)
        _write_file_atomically(folder, shard_file_name(shard), content)
        manifest_row = {
            "shard": shard,
            "file_name": shard_file_name(shard),
            "first_slot": first_slot,
            "n_sequences": n_sequences,
            "n_tokens": n_tokens,
            "n_bytes": content.nbytes,
            "sha256": hashlib.sha256(content).hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([manifest_row])


def _write_file_atomically(folder: str, name: str, content: bytes | np.ndarray) -> None:
    """Write to a unique temporary file and rename it, so readers never see a partial file."""
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as sink:
        sink.write(content)
    fs.move(temp_path, f"{path}/{name}")
