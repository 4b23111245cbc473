"""Vectorized text processing with NumPy: code points, word tokenization and word hashes."""

import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from starloom.llm.arrays import HASH_MULTIPLIER, batch_by_size, mix_hash64

# Kana and the common Han characters, which are written without spaces.
_UNSPACED_CODE_POINTS = range(0x3040, 0xA000)

_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))


def iter_text_batches(
    texts: pa.Array, max_bytes: int = 1 << 18, max_rows: int = 1024
) -> Iterator[slice]:
    """Yield batch slices that keep per-character arrays small, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return batch_by_size(np.maximum(sizes, max_bytes // max_rows), max_bytes)


def strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings."""
    return texts.fill_null("").to_pylist()


def to_lowercase_code_points(
    texts: Sequence[str], kept: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of the texts and each text's start offset.

    Zeros are placed before, between and after the texts, and replace every character outside the
    regex character class ``kept``. The final offset is the total length.
    """
    joined = " ".join(["", *texts, ""]).encode("utf-32-le")
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return _build_lowercase_table(kept).take(np.frombuffer(joined, "<u4")), offsets


class TokenizedTexts:
    """A batch of texts tokenized into words: case-insensitive sequences of letters and digits.

    In scripts written without spaces, each character is a word.

    Attributes:
        borders: The index of each text's first word, followed by the total word count.
        text_of: The index of the text that contains each word.
    """

    def __init__(self, texts: Sequence[str]):
        code_points, self._text_starts = to_lowercase_code_points(
            texts, r"[\p{L}\p{M}\p{N}]"
        )
        is_word_char = code_points != 0
        is_spaced_script = is_word_char & (
            (code_points < _UNSPACED_CODE_POINTS.start)
            | (code_points >= _UNSPACED_CODE_POINTS.stop)
        )
        is_boundary = ~(is_spaced_script[:-1] & is_spaced_script[1:])
        self._starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self.lengths = (
            np.flatnonzero(is_word_char[:-1] & is_boundary) + 1 - self._starts
        )
        self.borders = np.searchsorted(self._starts, self._text_starts)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.borders))

        # Polynomial hash: each word is a difference of prefix sums, rescaled to cancel its offset.
        self._scales = _compute_powers(_HASH_MULTIPLIER_INVERSE, len(code_points))[
            self._starts
        ]
        self._sums = _compute_powers(HASH_MULTIPLIER, len(code_points))
        self._sums *= code_points
        np.cumsum(self._sums, out=self._sums)
        self._before = self._sums[self._starts - 1]
        self.hashes = self._hash_beginnings(slice(None), self.lengths)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and hashes of ``length``-character prefixes, skipping shorter words."""
        word_indices = np.flatnonzero(self.lengths >= length)
        return word_indices, ~self._hash_beginnings(word_indices, length)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every word n-gram within each text."""
        count = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:count]
        for offset in range(1, n):
            hashes = hashes * HASH_MULTIPLIER + self.hashes[offset : offset + count]
        word_indices = np.flatnonzero(self.text_of[:count] == self.text_of[n - 1 :])
        return word_indices, hashes[word_indices]

    def offsets(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the zero-based character offset of each given word within its text."""
        return (
            self._starts[word_indices] - self._text_starts[self.text_of[word_indices]]
        )

    def _hash_beginnings(
        self, word_indices: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        polynomials = (
            self._sums[self._starts[word_indices] + lengths - 1]
            - self._before[word_indices]
        )
        return mix_hash64(polynomials * self._scales[word_indices])


@cache
def _build_lowercase_table(kept: str) -> np.ndarray:
    """Map each code point to its lowercase form, or to zero if outside the regex class ``kept``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.zeros_like(code_points)
    for match in regex.finditer(
        f"{kept}+", code_points.tobytes().decode("utf-32-le", "replace")
    ):
        table[match.start() : match.end()] = [
            ord(character.lower()[0]) for character in match[0]
        ]
    return table


def _compute_powers(base: np.uint64, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base``, modulo 2**64."""
    return np.cumprod(np.broadcast_to(base, count))
