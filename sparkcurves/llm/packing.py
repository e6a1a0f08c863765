"""Pack tokenised documents into fixed-size training sequences with online best-fit bin packing.

Documents are hashed by id into buckets (lanes) of fixed expected size, and each lane is streamed
through a packer with a bounded number of open bins. Lane assignment and ordering depend only on
the documents, so the result is deterministic across partitionings and task retries.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkcurves.functions.columns import quoted
from sparkcurves.llm.bpe import PACKED_ID
from sparkcurves.workspace import get_shuffle_partitions

SEQUENCE_LENGTH = 2048
MAX_OPEN_BINS = 1024
DOCUMENTS_PER_LANE = 16_384


class BestFitPacker:
    """Bounded-space best-fit packer. Bitset bit ``f`` is set if an open bin has ``f`` free slots."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._free_bits = 0
        self._bins_by_free: dict[int, list[int]] = {}
        self._n_started = 0
        self.n_open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest open bin that fits it and return the bin id and offset.

        If no bin fits, open a new one, evicting the fullest bin if ``max_open`` would be exceeded.
        """
        if candidate_bits := self._free_bits >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self._n_started
            self._n_started += 1
        if remaining := free_space - length:
            if self.n_open == self._max_open:
                self._take(_lowest_set_bit(self._free_bits))
            self._bins_by_free.setdefault(remaining, []).append(bin_id)
            self._free_bits |= 1 << remaining
            self.n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_bits ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    ids: str = "ids",
    capacity: int = SEQUENCE_LENGTH,
    separator: int = 0,
    open_bins: int = MAX_OPEN_BINS,
    documents_per_lane: int = DOCUMENTS_PER_LANE,
    keep_ids: bool = True,
) -> DataFrame:
    """Assign each document piece a position in a sequence of at most ``capacity`` tokens.

    ``separator`` is appended to each document; null ``ids`` are treated as empty. Only documents
    longer than a sequence are split, into full-length pieces and a remainder. Duplicate rows are
    packed separately, null document ids are preserved, and other columns are ignored. Empty input
    produces empty output.

    Args:
        docs: Documents with packed token ids, as returned by ``bpe.encode(packed=True)``.
        doc_id: Name of the document id column.
        ids: Name of the packed token id column.
        capacity: Maximum number of tokens per sequence.
        separator: Token id appended to each document.
        open_bins: Maximum number of open sequences per lane.
        documents_per_lane: Expected lane size. Each lane wastes about half a sequence.
        keep_ids: Whether to include token ids in the output. If false, only metadata is shuffled.

    Returns:
        One row per piece: ``doc_id``, zero-based ``piece`` index, ``start`` within the document,
        ``length``, ``ids_crc32``, optionally ``ids``, and the assigned ``sequence_id`` and ``offset``.
    """
    if min(capacity, open_bins, documents_per_lane) < 1:
        raise ValueError("capacity, open_bins and documents_per_lane must be positive")
    pieces = _split_documents(docs, doc_id, ids, capacity, separator)
    if not keep_ids:
        pieces = pieces.drop("ids")
    columns = pieces.columns
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane = packer = None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            items = zip(batch["lane"].to_pylist(), batch["length"].to_pylist())
            for row, (lane, length) in enumerate(items):
                if lane != current_lane:
                    current_lane = lane
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                assignments[:, row] = bin_id * n_lanes + lane, offset
            output = batch.select(columns).append_column(
                "sequence_id", pa.array(assignments[0])
            )
            yield output.append_column("offset", pa.array(assignments[1]))

    n_docs = max(docs.count(), 1)
    n_lanes = math.ceil(n_docs / documents_per_lane)
    # Process each lane in batches (waves) sorted by descending length. A wave is sized so that its
    # long pieces just fit in the open bins, letting its short pieces fill the remaining space.
    n_waves = math.ceil(n_docs / n_lanes / (2 * open_bins))
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_lanes * n_waves))
    return (
        pieces.withColumns(
            {"lane": bucket % n_lanes, "wave": F.floor(bucket / n_lanes)}
        )
        .repartitionById(
            min(n_lanes, get_shuffle_partitions(docs.sparkSession)), F.expr("int(lane)")
        )
        .sortWithinPartitions(
            "lane", "wave", F.desc("length"), "doc_id", "piece", "ids_crc32"
        )
        .mapInArrow(pack_partition, schema)
    )


def _split_documents(
    docs: DataFrame, doc_id: str, ids: str, capacity: int, separator: int
) -> DataFrame:
    id_size = PACKED_ID.itemsize
    separator_bytes = F.lit(np.array(separator, PACKED_ID).tobytes())
    terminated_docs = docs.select(
        F.col(quoted(doc_id)).alias("doc_id"),
        F.concat(F.coalesce(F.col(quoted(ids)), F.lit(b"")), separator_bytes).alias(
            "whole"
        ),
    )
    last_piece = F.floor((F.length("whole") - 1) / (capacity * id_size)).cast("int")
    start = F.col("piece") * capacity
    return (
        terminated_docs.withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece)))
        .withColumn(
            "ids", F.substring("whole", start * id_size + 1, capacity * id_size)
        )
        .select(
            "doc_id",
            "piece",
            start.cast("long").alias("start"),
            F.floor(F.length("ids") / id_size).alias("length"),
            F.crc32("ids").alias("ids_crc32"),
            "ids",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence with ``doc_ids``, ``offsets`` and packed ``ids``.

    Every piece has at least one token, so group size is bounded by the sequence length.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )
