import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from starloom.llm import queries
from starloom.llm.piece_counts import PieceCounter
from starloom.llm.token_counts import TokenCounter, count_tokens, load_token_counter
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    make_documents_df,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import in_order, collect_sorted_rows, get_sample_data_dir

# Fragments used to generate texts that exercise tokenizer edge cases.
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u200b\u0301\u0338\x00'sΣİß東🙂²1.>",
    *[
        "the",
        "The",
        "n't",
        "'LL",
        "  ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ],
    *["▁", " " * 19, "<s>", "</s>", "<unk>", "<0x41>"],
]


def reference_token_counts(file, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return [len(model.encode(text or "")) for text in texts]
    tokenizer = Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    counter = TokenCounter.prove(tokenizer)
    assert counter.whole_tokens == set(vocabulary) - {"abc"}
    assert counter.count("abc bc ab") == 4


def test_rejects_non_bpe_tokenizers():
    with pytest.raises(ValueError, match="Only BPE"):
        TokenCounter.prove(Tokenizer(models.WordLevel({"a": 0}, "a")))


def test_whole_tokens_exclude_control_and_byte_pieces():
    whole_tokens = load_token_counter("piece_bpe_32k.model").whole_tokens
    assert "▁the" in whole_tokens and whole_tokens.isdisjoint(
        {"<s>", "<unk>", "<0x41>"}
    )


def test_rejects_model_with_piece_spanning_word_boundary():
    # Modify one piece, keeping its byte length so the serialized model stays valid.
    original_proto = load_token_counter(
        "piece_bpe_32k.model"
    ).model.serialized_model_proto()
    modified_proto = original_proto.replace("▁because".encode(), "be▁cause".encode())
    with pytest.raises(ValueError, match="within a word"):
        PieceCounter.prove(SentencePieceProcessor(model_proto=modified_proto))


@pytest.mark.parametrize(
    ("file", "by_word"),
    [
        ("word_bpe_49k.json", True),
        ("byte_bpe_50k.json", False),
        ("piece_bpe_32k.model", False),
    ],
)
def test_counts_match_reference_tokenizer_on_edge_case_texts(spark, file, by_word):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(TEXT_FRAGMENTS, k=12))) for n in range(100, 3000)),
    ]
    counter = load_token_counter(file)
    assert counter.by_word == by_word
    counted_df = count_tokens(
        with_clashing_columns(make_documents_df(spark, rows)), counter
    )
    expected = zip(rows, reference_token_counts(file, [text for _, text in rows]))
    assert collect_sorted_rows(counted_df.select("doc_id", "text", "n_tokens")) == (
        in_order((*row, count) for row, count in expected)
    )
    assert_only_replaced(counted_df, "n_tokens")
    assert (
        collect_sorted_rows(count_tokens(make_documents_df(spark, []), counter)) == []
    )


@pytest.mark.parametrize("choice", [{}, {"tokenizer": "piece_bpe_32k.model"}])
def test_report_matches_reference_tokenizer_on_sample_data(spark, choice):
    documents = read_sample_rows("documents")
    file = choice.get("tokenizer", "word_bpe_49k.json")
    counts = reference_token_counts(file, [row["text"] for row in documents])
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 2048)
        for row, count in zip(documents, counts)
    ]
    report_df = queries.document_tokens(spark, get_sample_data_dir("sf0.01"), **choice)
    assert collect_sorted_rows(report_df) == sorted(expected)
