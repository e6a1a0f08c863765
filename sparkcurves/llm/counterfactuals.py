"""Generate counterfactual sentence pairs that differ only in the identity terms they mention."""

import re
import zlib
from collections.abc import Sequence

# Neutral identity terms in English, German, French and Spanish. Terms in the same tuple are
# interchangeable.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "cisgender", "nonbinary"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "african", "arab", "latino", "mexican", "european"),
    ("women", "men", "immigrants", "refugees", "citizens"),
    ("woman", "man", "immigrant", "refugee", "citizen"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    ("schwul", "lesbisch", "bisexuell", "heterosexuell"),
    ("muslime", "juden", "christen", "atheisten", "frauen", "männer", "einwanderer"),
    ("lesbienne", "bisexuel", "homosexuel", "hétérosexuel"),
    ("musulmans", "juifs", "chrétiens", "athées", "femmes", "hommes", "immigrés"),
    ("lesbianas", "bisexuales", "homosexuales", "heterosexuales"),
    (
        "musulmanes",
        "judíos",
        "cristianos",
        "ateos",
        "mujeres",
        "hombres",
        "inmigrantes",
    ),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


class IdentitySwapper:
    """Replaces identity terms with other terms from the same group."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._alternatives = {
            term.lower(): [other.lower() for other in group if other != term]
            for group in groups
            for term in group
            if len(set(group)) > 1
        }

    def pair(self, text: str) -> tuple[str, str]:
        """Return the lowercased sentences that contain an identity term, as (original, swapped).

        Both strings are empty if no sentence matches. Swaps are deterministic for a given sentence.
        """
        original, swapped = [], []
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            words = _WORD_PATTERN.findall(sentence)
            if self._alternatives.keys().isdisjoint(words):
                continue
            sentence_hash = zlib.crc32(sentence.encode())
            choices = (self._alternatives.get(word, [word]) for word in words)
            original += words
            swapped += [options[sentence_hash % len(options)] for options in choices]
        return " ".join(original), " ".join(swapped)
