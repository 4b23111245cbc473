"""Generate counterfactual sentences by swapping identity terms."""

import re
import zlib
from collections.abc import Iterator, Sequence

# Neutral English identity terms. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary", "cisgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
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
    ("black", "white", "asian", "hispanic", "latino", "arab", "indigenous"),
    ("african", "american", "european", "chinese", "indian", "mexican", "japanese"),
    ("immigrant", "refugee", "migrant", "foreigner", "citizen"),
    ("immigrants", "refugees", "migrants", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


class IdentitySwapper:
    """Replaces single-word identity terms with alternatives from the same term group."""

    def __init__(self, term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._others = {
            term.lower(): [other for other in group if other != term]
            for group in term_groups
            for term in group
            if len(set(group)) > 1
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield each sentence containing identity terms, paired with a copy that swaps them all.

        Replacements are chosen by a hash of the sentence, so they vary but are deterministic.
        """
        for sentence in _SENTENCE_PATTERN.findall(text):
            if not self._others.keys().isdisjoint(
                _WORD_PATTERN.findall(sentence.lower())
            ):
                yield sentence, self._swapped(sentence)

    def _swapped(self, sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())

        def replace_term(match: re.Match) -> str:
            alternatives = self._others.get(match[0].lower())
            return (
                alternatives[sentence_hash % len(alternatives)]
                if alternatives
                else match[0]
            )

        return _WORD_PATTERN.sub(replace_term, sentence)
