"""Count BPE tokens without materializing token ids."""

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sparkcurves.llm.arrays import list_sums
from sparkcurves.llm.blocks import make_block_udf, block_slices, text_or_empty
from sparkcurves.llm.pieces import pretokenize
from sparkcurves.llm.vocabulary import NO_SYMBOL, Vocabulary

# Size limits for a text block, within which pieces are deduplicated, and a task's piece cache.
COUNT_BLOCK_BYTES = 16 << 20
MAX_CACHE_BYTES = 16 << 20


class TokenCounter:
    """Counts tokens block by block, caching the first pieces seen, which tend to be frequent."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merges = [tuple(merge) for merge in vocabulary.merges.tolist()]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        self._known_pieces = pa.array([], pa.binary())
        self._known_counts = np.zeros(0, np.int64)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text in a block. The block must not contain nulls."""
        pieces, occurrences = pretokenize(texts, self._vocabulary)
        cache_indices = pc.index_in(pieces, self._known_pieces).fill_null(-1).to_numpy()
        is_new = cache_indices < 0
        new_pieces = pieces.filter(is_new)
        counts = np.empty(len(pieces), np.int64)
        counts[~is_new] = self._known_counts[cache_indices[~is_new]]
        counts[is_new] = self._count_pieces(new_pieces)
        if self._known_pieces.nbytes < MAX_CACHE_BYTES:
            self._known_pieces = pa.concat_arrays([self._known_pieces, new_pieces])
            self._known_counts = np.concatenate([self._known_counts, counts[is_new]])
        counts_per_text = [
            list_sums(counts[part.pieces], part.offsets) for part in occurrences
        ]
        return pa.array(np.concatenate(counts_per_text))

    def _count_pieces(self, pieces: pa.BinaryArray) -> np.ndarray:
        counts = np.empty(len(pieces), np.int64)
        for rows in block_slices(pieces):
            symbols, offsets = self._vocabulary.initial_symbols(pieces[rows])
            symbol_list = symbols.tolist()
            merge_counts = [
                self._count_merges(symbol_list[a:b])
                for a, b in pairwise(offsets.tolist())
            ]
            counts[rows] = list_sums(symbols != NO_SYMBOL, offsets) - merge_counts
        return counts

    def _count_merges(self, symbols: list[int]) -> int:
        """Count BPE merges on a linked list, always merging the leftmost lowest-rank pair first."""
        get_rank, merges = self._ranks.get, self._merges
        ranks = map(get_rank, pairwise(symbols))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        # The appended sentinel is also at index -1, so it terminates both ends of the list.
        symbols.append(NO_SYMBOL)
        prev_links = list(range(-1, len(symbols)))
        next_links = prev_links[2:]
        n_merges = 0
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            n_merges += 1
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            symbols[pos], symbols[right_pos] = merged, NO_SYMBOL
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return n_merges


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add a column with each full text's token count, computed as initial symbols minus merges.

    A piece of n bytes takes O(n log n) time, even when very long, and no shuffle is required. A
    special token counts as one, and null or empty text counts as zero. All rows are preserved,
    including duplicates, and an existing ``output_col`` is replaced. Empty input gives empty output.
    """
    count_udf = make_block_udf(
        TokenCounter(vocabulary).count, "long", COUNT_BLOCK_BYTES
    )
    return docs.withColumn(output_col, count_udf(text_or_empty(text_col)))
