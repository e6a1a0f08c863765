"""Byte-pair encoding (BPE) vocabularies, loaded from ``tokenizers`` library JSON files."""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkcurves.errors import SourceError
from sparkcurves.llm.blocks import unpack_binary

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
NO_SYMBOL = -1

# The two (normalizer, pre-tokenizer) configs that `pieces` implements, in tokenizer file format.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_LOSSLESS_PREPROCESSING = (None, _BYTE_LEVEL_CONFIG | {"use_regex": True})
_WORD_PREPROCESSING = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL_CONFIG | {"use_regex": False},
        ],
    },
)
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next free code point from 256."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    ]


def _is_supported(config: dict) -> bool:
    model = config["model"]
    expected_steps = (
        _WORD_PREPROCESSING
        if model.get("end_of_word_suffix")
        else _LOSSLESS_PREPROCESSING
    )
    unsupported_options = [model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS]
    for token in config["added_tokens"]:
        unsupported_options += [
            token.get(option) for option in _UNSUPPORTED_TOKEN_OPTIONS
        ]
    preprocessing_matches = (
        config["normalizer"],
        config["pre_tokenizer"],
    ) == expected_steps
    return (
        model["type"] == "BPE"
        and preprocessing_matches
        and not any(unsupported_options)
    )


def _has_valid_merge_order(merges: np.ndarray, vocab_size: int) -> bool:
    """Check that each merged token comes from one merge, ranked before all merges that use it."""
    ranks = np.arange(len(merges))
    rank_by_token = np.full(vocab_size, -1)
    rank_by_token[merges[:, 2]] = ranks
    inputs_precede_merge = rank_by_token[merges[:, :2]].max(axis=1) < ranks
    return bool(np.all(inputs_precede_merge & (rank_by_token[merges[:, 2]] == ranks)))


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A byte-level BPE vocabulary, serialized with the tasks so executors do not need the file.

    Attributes:
        tokens: The bytes of each token, indexed by id.
        merges: One row of ids (left, right, merged) per rank.
        byte_ids: The token id of each byte: row 0 within a pre-token, row 1 at its end.
        special: The ids of special tokens, which are never split.
        word_level: Whether text is lowercased and end-of-word markers replace whitespace.
    """

    tokens: pa.BinaryArray
    merges: np.ndarray
    byte_ids: np.ndarray
    special: dict[str, int]
    word_level: bool

    @classmethod
    def named(cls, file_name: str, directory: str | None = None) -> Self:
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
        if not directory:
            raise SourceError(
                f"name the folder of {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        return cls.read(Path(directory, file_name))

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Load a tokenizer file, raising if this package cannot reproduce its token ids."""
        try:
            config = json.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, ValueError) as exc:
            raise SourceError(f"cannot read the tokenizer file {path}") from exc
        if not _is_supported(config):
            raise SourceError(
                f"{path} is not a plain or word-level byte-pair tokenizer"
            )
        model = config["model"]
        alphabet = _build_byte_alphabet()
        token_to_id = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = [b""] * (max([*token_to_id.values(), *special_tokens.values()]) + 1)
        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        for token, token_id in token_to_id.items():
            stripped = token.removesuffix(suffix)
            word_end = b" " if stripped != token else b""
            tokens[token_id] = (
                stripped.translate(byte_decoder).encode("latin-1", "replace") + word_end
            )
        for token, token_id in special_tokens.items():
            tokens[token_id] = token.encode()

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        merges = np.array(merges, np.int32).reshape(-1, 3)
        if not _has_valid_merge_order(merges, len(tokens)):
            raise SourceError(
                f"the merges of {path} are not in the order they were learned"
            )
        byte_ids = np.array(
            [[token_to_id[c + end] for c in alphabet] for end in ("", suffix)], np.int32
        )
        return cls(
            pa.array(tokens, pa.binary()),
            merges,
            byte_ids,
            special_tokens,
            bool(suffix),
        )

    def initial_symbols(
        self, pretokens: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one symbol per byte of the non-empty ``pretokens``, and their offsets.

        A special token gets its id at its first position and ``NO_SYMBOL`` at the remaining ones.
        """
        data, offsets = unpack_binary(pretokens)
        symbols = self.byte_ids[0][data]
        symbols[offsets[1:] - 1] = self.byte_ids[1][data[offsets[1:] - 1]]
        for token, token_id in self.special.items():
            index = pc.index(pretokens, token.encode()).as_py()
            if index >= 0:
                symbols[offsets[index] : offsets[index + 1]] = NO_SYMBOL
                symbols[offsets[index]] = token_id
        return symbols, offsets
