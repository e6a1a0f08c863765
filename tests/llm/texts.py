"""Texts made up for the tests, and plain versions of what the operators compute from them."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "It's what they'd've said, isn't it?  'Tis 'll 're",
    "  two  blanks and a tail  ",
    "x y\x85z w\x1cv\x00u",
    "ÉCOLE é İstanbul ΟΔΥΣΣΕΥΣ ǅ ﬁ",
    "数学は楽しい 😀👩\u200d👩\u200d👧 ½ ²³ ٣٤ 12345",
    "before<|endoftext|> after <|ENDOFTEXT|><|startoftext|><|endoftext|",
    "a" * 1001 + " " * 70 + "=" * 333,
    "same same same same same same",
    "same same same same same same",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of random words, each three to eight letters long."""
    rng = random.Random(seed)
    lengths = (rng.randint(3, 8) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_TO_LOWER))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(
    texts: dict[int, str | None], width: int, threshold: float
) -> list[dict]:
    """Return each document's shingle count and connected component, using all-pairs Jaccard similarity."""
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in texts.items()}
    components, min_similarity = {doc_id: doc_id for doc_id in shingles}, Fraction(
        str(threshold)
    )
    for left, right in combinations(shingles, 2):
        n_shared = len(shingles[left] & shingles[right])
        if n_shared and n_shared >= min_similarity * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        ):
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        {"doc_id": i, "n_shingles": len(shingles[i]), "component_id": components[i]}
        for i in shingles
    ]


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids
