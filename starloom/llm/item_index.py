"""Index a block of benchmark items by seed n-gram and align candidate passages against them."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.llm.alignment import MATCH_SCORE, align, compute_score_upper_bounds
from starloom.llm.arrays import HashSet, batch_by_size, expand_ranges, find_run_starts
from starloom.llm.texts import TokenizedTexts, strings

_WORDS_PER_CHUNK = 200
_PAIRS_PER_BATCH = 1 << 18
_WORDS_PER_ALIGNMENT = 1 << 12


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a passage to an item. Case and punctuation are ignored.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. Its
    *similarity* is its score divided by that of an exact match. Items longer than 200 words are
    aligned in overlapping chunks of that length. ``common_share`` and ``spared_share`` only affect
    performance, not results.

    Attributes:
        seed_words: The n-gram length. Shorter items never match.
        min_similarity: The similarity required for a match.
        min_words: Regardless of similarity, a match must score as much as this many consecutive
            matching words, or match the entire item.
        enough_words: A score worth this many consecutive matching words is sufficient, regardless
            of item length.
        common_share: An n-gram is common if it occurs in more than this fraction of the documents
            and in more than ten documents.
        spared_share: The maximum fraction of an item's n-grams treated as common, most frequent
            first. A passage with only common seeds skips alignment if its score upper bound is
            too low.
    """

    seed_words: int = 3
    min_similarity: float = 0.4
    min_words: int = 8
    enough_words: int = 13
    common_share: float = 1e-4
    spared_share: float = 0.15


class ItemIndex:
    """Index of the word hashes, alignment chunks and n-grams of one block of items."""

    def __init__(self, items: pa.Table, criteria: MatchCriteria):
        self.criteria = criteria
        words = TokenizedTexts(strings(items["text"]))
        self._words = words.hashes

        lengths = np.diff(words.borders)
        stride = _WORDS_PER_CHUNK // 2
        max_offsets = (lengths - _WORDS_PER_CHUNK).clip(min=0)
        item_indices, chunk_numbers = expand_ranges(
            np.zeros_like(lengths), 1 - (-max_offsets // stride)
        )
        self._item_ids = items["item_id"].combine_chunks().take(item_indices)
        self._starts = words.borders[item_indices] + np.minimum(
            chunk_numbers * stride, max_offsets[item_indices]
        )
        self._lengths = np.minimum(lengths[item_indices], _WORDS_PER_CHUNK)

        ngram_starts, hashes = words.ngrams(criteria.seed_words)
        self.ngrams = HashSet(hashes)
        seed_counts = (self._lengths - criteria.seed_words + 1).clip(min=0)
        chunk_ids, seed_starts = expand_ranges(self._starts, seed_counts)
        ngram_ids = self.ngrams.find(
            hashes[np.searchsorted(ngram_starts, seed_starts)]
        )[1]
        self._seeds = np.array(
            [ngram_ids, chunk_ids, seed_starts - self._starts[chunk_ids]], np.int32
        )
        self._is_common = np.zeros(len(ngram_ids), bool)

    def mark_common_seeds(
        self, frequencies: np.ndarray, frequency_threshold: float
    ) -> None:
        """Mark each chunk's most frequent n-grams and sort all seeds for :meth:`copies_in`."""
        ngram_ids, chunk_ids, _ = self._seeds
        frequency_order = np.lexsort((-frequencies[ngram_ids], chunk_ids))
        ranks = np.arange(len(chunk_ids)) - np.searchsorted(chunk_ids, chunk_ids) + 1
        is_top_ranked = (
            ranks <= self.criteria.spared_share * np.bincount(chunk_ids)[chunk_ids]
        )
        is_common = frequencies[ngram_ids[frequency_order]] > frequency_threshold
        ngram_order = np.argsort(ngram_ids[frequency_order])
        self._seeds = np.ascontiguousarray(self._seeds[:, frequency_order[ngram_order]])
        self._is_common = (is_top_ranked & is_common)[ngram_order]

    def copies_in(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, list]]:
        """Yield batches of matches as (text indices, match columns)."""
        for chunk_ids, starts, stops in self._seeded_passages(words):
            lengths = self._lengths[chunk_ids]
            scores, match_starts, match_ends = align(
                *self._word_rows(words, chunk_ids, starts, stops)
            )
            hits = np.flatnonzero(scores >= self._needed_scores(chunk_ids))
            match_starts = (starts + match_starts)[hits]
            match_ends = (starts + match_ends - 1)[hits]
            yield words.text_of[match_starts], [
                self._item_ids.take(chunk_ids[hits]),
                scores[hits],
                scores[hits] / (MATCH_SCORE * lengths[hits]),
                words.offsets(match_starts),
                words.offsets(match_ends) + words.lengths[match_ends],
            ]

    def _seeded_passages(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of chunk IDs with the start and stop word offsets of candidate passages.

        Each seed hit implies a start offset for its chunk in the text. Rounding it down to a
        multiple of the chunk length lets hits from the same match be deduplicated; the passage
        extends well beyond that offset. Hits on common seeds are mostly coincidental, so their
        passages are prefiltered by a score upper bound.
        """
        ngram_starts, hashes = words.ngrams(self.criteria.seed_words)
        positions, ngram_ids = self.ngrams.find(hashes)
        ngram_ids = ngram_ids.astype(self._seeds.dtype)
        lows, highs = (
            np.searchsorted(self._seeds[0], ngram_ids, side)
            for side in ("left", "right")
        )
        for hit_slice in batch_by_size(highs - lows, _PAIRS_PER_BATCH):
            hit_indices, seed_indices = expand_ranges(
                lows[hit_slice], highs[hit_slice] - lows[hit_slice]
            )
            hit_starts = ngram_starts[positions[hit_slice][hit_indices]]
            _, chunk_ids, offsets = self._seeds[:, seed_indices]
            text_indices = words.text_of[hit_starts]
            lengths = self._lengths[chunk_ids]
            anchors = (
                hit_starts
                - offsets
                - (hit_starts - offsets - words.borders[text_indices]) % lengths
            )
            starts = np.maximum(anchors - lengths // 2, words.borders[text_indices])
            stops = np.minimum(
                anchors + 2 * lengths + lengths // 2, words.borders[text_indices + 1]
            )
            is_common = self._is_common[seed_indices]
            order = np.lexsort((is_common, stops, starts, chunk_ids, lengths))
            candidates = order[
                find_run_starts(chunk_ids[order], starts[order], stops[order])
            ]
            common_only = candidates[is_common[candidates]]
            may_match = ~is_common
            for batch in batch_by_size(lengths[common_only], _WORDS_PER_ALIGNMENT):
                indices = common_only[batch]
                upper_bounds = compute_score_upper_bounds(
                    *self._word_rows(
                        words, chunk_ids[indices], starts[indices], stops[indices]
                    )
                )
                may_match[indices] = upper_bounds >= self._needed_scores(
                    chunk_ids[indices]
                )
            candidates = candidates[may_match[candidates]]
            for batch in batch_by_size(lengths[candidates], _WORDS_PER_ALIGNMENT):
                yield chunk_ids[candidates[batch]], starts[candidates[batch]], stops[
                    candidates[batch]
                ]

    def _word_rows(
        self,
        words: TokenizedTexts,
        chunk_ids: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return padded word-hash matrices for the chunks and their passages, one row per pair."""
        return (
            _build_padded_rows(
                self._words,
                self._starts[chunk_ids],
                self._lengths[chunk_ids],
                padding=0,
            ),
            _build_padded_rows(words.hashes, starts, stops - starts, padding=1),
        )

    def _needed_scores(self, chunk_ids: np.ndarray) -> np.ndarray:
        """Return the minimum alignment score required to match each chunk."""
        criteria = self.criteria
        lengths = self._lengths[chunk_ids]
        required_words = (criteria.min_similarity * lengths).clip(
            max=criteria.enough_words
        )
        return MATCH_SCORE * np.maximum(
            required_words, np.minimum(lengths, criteria.min_words)
        )


def _build_padded_rows(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, padding: int
) -> np.ndarray:
    columns = np.arange(lengths.max())
    rows = values.take(starts[:, None] + columns, mode="clip")
    return np.where(columns < lengths[:, None], rows, values.dtype.type(padding))
