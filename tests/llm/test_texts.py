import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.arrays import HashSet, batch_by_size, rebatch_by_group
from starloom.llm.texts import TokenizedTexts


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbBéÉ1 ,\n’", max_size=12), max_size=4))
def test_hashes_match_iff_words_match_ignoring_case(texts):
    tokenized = TokenizedTexts(texts)
    expected = [
        (text_index, match.start(), match[0].lower())
        for text_index, text in enumerate(texts)
        for match in regex.finditer(r"\w+", text)
    ]
    offsets = tokenized.offsets(np.arange(len(tokenized.hashes)))
    assert list(zip(tokenized.text_of, offsets)) == [token[:2] for token in expected]
    words = [word for *_, word in expected]
    assert (
        len(set(zip(words, tokenized.hashes)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


def test_ngrams_respect_text_boundaries_and_treat_han_characters_as_words():
    start_indices, hashes = TokenizedTexts(["a b", "c A b", "東京x"]).ngrams(2)
    assert start_indices.tolist() == [0, 2, 3, 5, 6]
    assert hashes[0] == hashes[2] != hashes[1]


def test_batch_by_size_respects_limit_and_isolates_oversized_items():
    batches = batch_by_size(np.array([2, 2, 9, 1, 0, 3]), limit=4)
    assert [(batch.start, batch.stop) for batch in batches] == [(0, 2), (2, 3), (3, 6)]


def test_rebatch_by_group_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2, 2], [2, 2], [2, 3], [4])
    ]
    group_sizes = [
        sizes.tolist() for _, sizes in rebatch_by_group(batches, ["key"], rows=3)
    ]
    assert group_sizes == [[1], [5], [1, 1]]


def test_hash_set_finds_only_members():
    query_hashes = np.array([5, 6, 2**63, 7], np.uint64)
    query_indices, member_indices = HashSet(query_hashes[[2, 0]]).find(query_hashes)
    assert (query_indices.tolist(), member_indices.tolist()) == ([0, 2], [0, 1])
    assert not HashSet(query_hashes[:0]).find(query_hashes)[0].size
