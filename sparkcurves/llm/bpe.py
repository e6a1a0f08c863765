"""Byte-pair encoding (BPE) using an index of pair positions, and the corresponding decoding.

Each task pre-tokenizes a block of its partition into distinct pieces and indexes the positions of
every mergeable pair. It then applies the indexed merges in ascending rank order, each at all of its
positions at once, and indexes the newly created pairs. No shuffle is required.
"""

from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.columns import quoted
from sparkcurves.llm.arrays import list_sums, lengths_to_offsets, run_offsets
from sparkcurves.llm.blocks import (
    to_list_array,
    make_block_udf,
    pack_binary,
    text_or_empty,
    unpack_binary,
)
from sparkcurves.llm.pieces import pretokenize
from sparkcurves.llm.vocabulary import NO_SYMBOL, Vocabulary

# Packed ids are little-endian unsigned 32-bit integers in one binary value.
PACKED_ID = np.dtype("<u4")
# Bytes of text per index. Each active rank has a fixed overhead, so larger blocks are faster.
INDEX_BYTES = 10 << 20
_MAX_POSITIONS_PER_BATCH = 1 << 18


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


class PairIndex:
    """Stores the symbols of many pieces as linked lists and indexes mergeable pair positions."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: np.ndarray):
        self._merges, self._offsets = merges, offsets
        self._ranks = pd.Index(_pair_keys(merges[:, 0], merges[:, 1]))
        # The position one past the end is the sentinel node before and after every piece.
        sentinel = len(symbols)
        self._symbols = np.append(symbols, np.int32(NO_SYMBOL))
        self._after = np.arange(1, sentinel + 2, dtype=np.int32)
        self._before = self._after - 2
        self._after[offsets[1:] - 1] = self._after[sentinel] = self._before[offsets] = (
            sentinel
        )
        self._places: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, sentinel, _MAX_POSITIONS_PER_BATCH):
            self._file(
                np.arange(start, min(start + _MAX_POSITIONS_PER_BATCH, sentinel))
            )

    def merge_all(self) -> pa.BinaryArray:
        """Apply all active merges in rank order and return the packed ids of each piece."""
        while self._active:
            self._merge(heappop(self._active))
        has_symbol = self._symbols != NO_SYMBOL
        offsets = lengths_to_offsets(list_sums(has_symbol, self._offsets))
        return pack_binary(self._symbols[has_symbol].astype(PACKED_ID), offsets)

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions`` by merge rank."""
        keys = _pair_keys(
            self._symbols[positions], self._symbols.take(self._after[positions])
        )
        ranks = self._ranks.get_indexer(keys)
        entries = np.sort((ranks << 32 | positions)[ranks >= 0])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        runs = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[runs[:-1]].tolist(), pairwise(runs.tolist())
        ):
            if rank not in self._places:
                self._places[rank] = []
                heappush(self._active, rank)
            self._places[rank].append(positions[start:end])

    def _merge(self, rank: int) -> None:
        symbols = self._symbols
        next_pos = self._after
        prev_pos = self._before
        left, right, merged = self._merges[rank].tolist()
        positions = np.concatenate(self._places.pop(rank), dtype=np.intp)
        # Skip stale entries, where a lower-ranked merge has already consumed either symbol.
        positions = positions[
            (symbols[positions] == left) & (symbols.take(next_pos[positions]) == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = next_pos[positions]
        successors = next_pos.take(right_positions)
        symbols[positions], symbols[right_positions] = merged, NO_SYMBOL
        next_pos[positions], prev_pos[successors] = successors, positions
        predecessors = prev_pos[positions]
        self._file(
            np.concatenate(
                [positions, predecessors[symbols.take(predecessors) != merged]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of a repeated symbol, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.BinaryArray:
    """Encode each text in a block as packed token ids. The block must not contain nulls."""
    pieces, occurrences = pretokenize(texts, vocabulary)
    pa.default_memory_pool().release_unused()
    piece_ids = PairIndex(
        *vocabulary.initial_symbols(pieces), vocabulary.merges
    ).merge_all()
    return pa.concat_arrays([_joined(piece_ids, *part) for part in occurrences])


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.StringArray:
    """Decode each list of token ids in a block to text."""
    values, offsets = unpack_ids(ids)
    in_vocab = (values >= 0) & (values < len(vocabulary.tokens))
    text_bytes = _joined(
        vocabulary.tokens,
        values[in_vocab],
        lengths_to_offsets(list_sums(in_vocab, offsets)),
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )


def unpack_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat ids and offsets of a list or packed column. Null ids become ``NO_SYMBOL``."""
    if pa.types.is_list(ids.type):
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return ids.flatten().fill_null(NO_SYMBOL).to_numpy(), lengths_to_offsets(
            lengths
        )
    data, offsets = unpack_binary(ids)
    return data.view(PACKED_ID), offsets // PACKED_ID.itemsize


def _joined(
    table: pa.BinaryArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Concatenate the ``table`` entries for each list of ``indices`` delimited by ``offsets``."""
    data, byte_offsets = unpack_binary(table.take(indices))
    return pack_binary(data, byte_offsets[offsets])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output: str = "ids",
    packed: bool = False,
) -> DataFrame:
    """Add a column with the token ids of each full text, matching the ``tokenizers`` library.

    No special tokens are added, but those already in the text map to their special ids. Null or
    empty text yields no ids. All rows are kept, including duplicates, and an existing ``output``
    column is replaced. Empty input gives empty output.

    Args:
        docs: Any DataFrame with a text column.
        vocabulary: The tokens and merge rules.
        text: Name of the column to encode.
        output: Name of the column to add.
        packed: Return one binary value of ``PACKED_ID`` integers instead of ``array<int>``. Spark
            can slice, hash and shuffle this format without iterating over every id.
    """

    def encode_block(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, vocabulary)
        if packed:
            return ids
        values, offsets = unpack_ids(ids)
        return to_list_array(values.astype(np.int32), offsets)

    encode_udf = make_block_udf(
        encode_block, "binary" if packed else "array<int>", INDEX_BYTES
    )
    return docs.withColumn(output, encode_udf(text_or_empty(text)))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", output: str = "text"
) -> DataFrame:
    """Add a column with the text decoded from each row's token ids, in array or packed format.

    Null lists decode to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. A word-level vocabulary yields its normalised pieces, each followed by a space.
    An existing ``output`` column is replaced, and empty input gives empty output.
    """
    decode_udf = make_block_udf(lambda block: decode_ids(block, vocabulary), "string")
    return df.withColumn(output, decode_udf(F.col(quoted(ids))))
