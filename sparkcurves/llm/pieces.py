"""Pre-tokenization: split texts into the pieces within which BPE merges are applied.

A piece is a run of letters, digits, other symbols or whitespace, or an English contraction.
Boundaries match the tokenizer's own regex but are computed with vectorised array operations.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from sparkcurves.llm.arrays import lengths_to_offsets
from sparkcurves.llm.blocks import block_slices, pack_binary
from sparkcurves.llm.vocabulary import Vocabulary
from sparkcurves.llm.words import is_utf8_start_byte

# Contraction suffixes that form a separate piece with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _SIGN, _LETTER, _DIGIT, _SPACE = range(5)
_KIND_PATTERNS = {_LETTER: r"\p{L}", _DIGIT: r"\p{N}", _SPACE: r"\s"}
# Latin letters and common punctuation never compose, and lowercase identically in all Unicode versions.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff\u2010-\u205f]")


class PieceOccurrences(NamedTuple):
    """A block of consecutive texts as indices into the distinct pieces, with per-text offsets."""

    pieces: np.ndarray
    offsets: np.ndarray


def pretokenize(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.BinaryArray, list[PieceOccurrences]]:
    """Return the distinct pieces and their occurrences. ``texts`` must not contain nulls."""
    pretokenizer = _PreTokenizer(vocabulary)
    blocks = [pretokenizer.cut(texts[rows].to_pylist()) for rows in block_slices(texts)]
    encoded = pa.chunked_array(
        [pieces for pieces, _ in blocks], pa.binary()
    ).dictionary_encode()
    distinct_pieces = (
        encoded.chunks[-1].dictionary if encoded.chunks else pa.array([], pa.binary())
    )
    piece_ids = pa.chunked_array(
        [chunk.indices for chunk in encoded.chunks], pa.int32()
    )
    block_offsets = lengths_to_offsets([len(pieces) for pieces, _ in blocks])
    return distinct_pieces, [
        PieceOccurrences(piece_ids.slice(start, len(pieces)).to_numpy(), offsets)
        for start, (pieces, offsets) in zip(block_offsets, blocks)
    ]


def _normalize_text(text: str) -> str:
    if _NON_LATIN_PATTERN.search(text):
        return normalizers.Lowercase().normalize_str(
            normalizers.NFC().normalize_str(text)
        )
    return text.lower()


class _PreTokenizer:
    def __init__(self, vocabulary: Vocabulary):
        self._word_level = vocabulary.word_level
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def cut(self, texts: list[str]) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split texts into UTF-8 encoded pieces and return them with per-text offsets."""
        text_segments = [list(self._segments(text)) for text in texts]
        segments, is_special = zip(
            *(segment for text in text_segments for segment in text)
        )
        boundaries = lengths_to_offsets([len(segment) for segment in segments])
        joined = "".join(segments)
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        categories = self._kinds_of(code_points)
        is_start = self._piece_starts(code_points, categories, boundaries)
        for segment in np.flatnonzero(is_special):
            is_start[boundaries[segment] + 1 : boundaries[segment + 1]] = False

        starts = np.flatnonzero(is_start)
        data = np.frombuffer(joined.encode() + b" ", np.uint8)
        pieces = pack_binary(data, np.flatnonzero(is_utf8_start_byte(data))[starts])
        starts = starts[:-1]
        if self._word_level:
            is_non_space = categories[starts] != _SPACE
            pieces = pieces.filter(is_non_space)
            starts = starts[is_non_space]
        return pieces, np.searchsorted(
            starts,
            boundaries[lengths_to_offsets([len(text) for text in text_segments])],
        )

    def _segments(self, text: str) -> Iterator[tuple[str, bool]]:
        """Split on special tokens and yield ``(segment, is_special)``, normalising where needed."""
        for index, segment in enumerate(self._special.split(text)):
            is_special = index % 2 == 1
            yield (
                _normalize_text(segment)
                if self._word_level and not is_special
                else segment
            ), is_special

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points using the tokenizer library's Unicode version."""
        categories = self._kinds.take(code_points)
        if categories.all():
            return categories
        unseen = np.unique(code_points[categories == _UNSEEN])
        self._kinds[unseen] = _SIGN
        for category, pattern in _KIND_PATTERNS.items():
            category_filter = normalizers.Replace(Regex(f"[^{pattern}]"), "")
            matches = category_filter.normalize_str("".join(map(chr, unseen)))
            self._kinds[[ord(character) for character in matches]] = category
        return self._kinds.take(code_points)

    def _piece_starts(
        self, code_points: np.ndarray, categories: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the code points that start a piece, plus a trailing end sentinel."""
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[boundaries] = True
        is_start = is_boundary.copy()
        is_start[1:-1] |= categories[1:] != categories[:-1]
        if self._word_level:
            is_start[:-1] |= categories == _DIGIT
        else:
            # Split off the last whitespace before a non-space piece; a plain space joins that piece.
            is_last_space = (categories == _SPACE) & is_start[1:] & ~is_boundary[1:]
            is_start[:-1] |= is_last_space
            is_start[1:] &= ~(is_last_space & (code_points == ord(" ")))

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + len(suffix) + 1] = True
        return is_start
