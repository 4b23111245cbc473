"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

import numpy as np

from starloom.llm.arrays import HASH_MULTIPLIER, HashSet, mix_hash64

# Score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH_SCORE = 2
EDIT_PENALTY = 1

# Each cell packs its alignment's start offset into this many low bits, and its score above them.
_START_BITS = 32


def align(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the best local alignment of each row of ``items`` with the same row of ``passages``.

    Returns the scores and the start and stop offsets in each passage. Rows may be right-padded
    with values that never occur in the other array.
    """
    match = MATCH_SCORE << _START_BITS
    penalty = EDIT_PENALTY << _START_BITS
    initial_cells = np.arange(passages.shape[1] + 1)
    gap_costs = initial_cells * penalty
    cells = np.tile(initial_cells, (len(passages), 1))
    best = cells.copy()
    for words in items.T:
        diagonal = cells[:, :-1] + np.where(passages == words[:, None], match, -penalty)
        cells = np.maximum(cells - penalty, initial_cells)
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        # The gap penalty is linear, so a running maximum covers every run of skipped passage words.
        cells = np.maximum.accumulate(cells + gap_costs, axis=1) - gap_costs
        np.maximum(best, cells, out=best)
    stops = (best >> _START_BITS).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(len(best)), stops], 1 << _START_BITS)
    return scores, starts, stops


def compute_score_upper_bounds(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Compute cheap upper bounds on the :func:`align` scores for rows of word hashes.

    Any alignment incurs a penalty for a passage word that is missing from the item, and for two
    adjacent passage words that both occur in the item but never as a bigram.
    """
    in_item = _isin_rowwise(passages, items)
    bigrams = (
        mix_hash64(hashes[:, :-1]) + hashes[:, 1:] for hashes in (passages, items)
    )
    gap_costs = np.zeros(in_item.shape, np.int64)
    gap_costs[:, 1:] = EDIT_PENALTY * (
        in_item[:, :-1] & in_item[:, 1:] & ~_isin_rowwise(*bigrams)
    )
    word_scores = np.where(in_item, MATCH_SCORE, -EDIT_PENALTY)
    totals = np.cumsum(word_scores - gap_costs, axis=1)
    # The gap before an alignment's first word is not penalized.
    return (totals - np.minimum.accumulate(totals - word_scores, axis=1)).max(
        axis=1, initial=0
    )


def _isin_rowwise(hashes: np.ndarray, members: np.ndarray) -> np.ndarray:
    salts = np.arange(len(hashes), dtype=np.uint64)[:, None] * HASH_MULTIPLIER
    is_member = np.zeros(hashes.size, bool)
    is_member[HashSet((members + salts).ravel()).find((hashes + salts).ravel())[0]] = (
        True
    )
    return is_member.reshape(hashes.shape)
