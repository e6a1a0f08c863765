"""Word splitting and n-gram hashing for a block of texts."""

from typing import NamedTuple, Self

import numpy as np

from sparkcurves.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    mix64,
    lengths_to_offsets,
    spans,
)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


class WordSpans(NamedTuple):
    """Byte ranges of words in ``data``; ``offsets`` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> Self:
        """Find the maximal runs of bytes in ``word_mask`` that do not cross a text boundary."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(word_mask & is_boundary[:-1])
        lengths = np.flatnonzero(word_mask & is_boundary[1:]) + 1 - starts
        return cls(data, starts, lengths, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def ngrams(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams in order, and their offsets per text.

        A text with fewer than ``ngram_size`` words yields a single n-gram of all its words, and a
        text with no words yields none.
        """
        n_words = np.diff(self.offsets)
        # Zero-pad after each text so that a short text still fills one window.
        padded_starts = self.offsets[:-1] + (ngram_size - 1) * np.arange(len(n_words))
        padded = np.zeros(
            len(self.starts) + (ngram_size - 1) * (len(n_words) + 1), np.uint64
        )
        padded[spans(padded_starts, n_words)] = self.hashes()
        window_hashes = np.zeros(len(padded) - ngram_size + 1, np.uint64)
        for shift in range(ngram_size):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[shift : shift + len(window_hashes)]
        n_ngrams = np.maximum(n_words - ngram_size + 1, np.minimum(n_words, 1))
        return mix64(window_hashes[spans(padded_starts, n_ngrams)]), lengths_to_offsets(
            n_ngrams
        )
