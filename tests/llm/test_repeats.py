import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem

from starloom.llm import queries, repeats
from starloom.llm.collection_bwt import build_index
from starloom.llm.repeats import find_repeats, remove_repeats
from starloom.sources import scratch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import in_order, collect_sorted_rows, get_sample_data_dir


def brute_force_repeat_spans(texts, window):
    encoded_texts = [(text or "").encode() for text in texts]
    ngrams_by_text = [
        [text[i : i + window] for i in range(len(text) - window + 1)]
        for text in encoded_texts
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    for text, ngrams in zip(encoded_texts, ngrams_by_text):
        repeat_mask = bytearray(len(text))
        for i, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                repeat_mask[i : i + window] = b"\1" * window
        yield [match.span() for match in re.finditer(b"\1+", repeat_mask)]


def assert_matches_brute_force(spark, rows, window, **options):
    actual = find_repeats(make_documents_df(spark, rows), window, **options).collect()
    expected = zip(rows, brute_force_repeat_spans([text for _, text in rows], window))
    assert in_order(
        (row.doc_id, row.text, list(map(tuple, row.repeats))) for row in actual
    ) == (in_order((*row, spans) for row, spans in expected))


@pytest.mark.parametrize("block_rows", [1, 5, 1000])
def test_index_matches_naive_suffix_sort_and_removes_temp_files(tmp_path, block_rows):
    rng = random.Random(block_rows)
    for _ in range(25):
        alphabet = b"a\x00\xffb"[: rng.randint(1, 4)]
        texts = [bytes(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(6)]
        texts.sort(key=len, reverse=True)
        lengths = np.array([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = np.cumsum(lengths) - lengths
        index = build_index(
            data, starts, lengths, 5, LocalFileSystem(), str(tmp_path), block_rows
        )

        suffixes = sorted(
            (text[i:], text_index, text[i - 1] if i else -1)
            for text_index, text in enumerate(texts)
            for i in range(len(text) + 1)
        )
        lcp_lengths = [
            len(os.path.commonprefix([left[0], right[0]]))
            for left, right in zip(suffixes, suffixes[1:])
        ]
        assert index.transform.tolist() == [prev_byte for *_, prev_byte in suffixes]
        assert index.prefixes.tolist() == [
            0,
            *(min(length, 5) for length in lcp_lengths),
        ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(("window", "shard_pieces"), [(1, 100), (9, 10_000), (17, 3)])
def test_random_texts_match_brute_force(spark, window, shard_pieces):
    rng = random.Random(window)
    fragments = ["a", "b", "é", "abab", "aaaaaaa"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(30)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), window, shard_pieces=shard_pieces
    )


def test_finds_frequent_passages_near_min_length_across_small_shards(spark):
    shared_passages = [
        generate_text(length, 80)[:length] for length in (160, 199, 200, 201, 420)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 40)}{chr(40 + n)}{shared_passages[n % 5]}{chr(40 + n)}{generate_text(-n - 99, 40)}",
        )
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, 200, shard_pieces=8)


def test_passages_are_split_once_despite_anchor_skew(spark, monkeypatch):
    passage_count = spark.sparkContext.accumulator(0)
    original_list_pieces = repeats._list_pieces

    def list_pieces_spy(batches, window, anchor):
        for batch in batches:
            passage_count.add(len(batch) if anchor == 150 else 0)
            yield from original_list_pieces([batch], window, anchor)

    monkeypatch.setattr(repeats, "_list_pieces", list_pieces_spy)
    rows = [(n, "a" * (300 + n)) for n in range(12)]
    assert_matches_brute_force(spark, rows, 200, shard_pieces=1)
    assert passage_count.value == len(rows)


def test_removes_intermediate_data_from_shared_storage(spark, monkeypatch, tmp_path):
    repeats.ship_library(spark)
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    assert_matches_brute_force(
        spark, [(n, f"{n}{generate_text(1, 80)}{n}") for n in range(3)], 200
    )
    assert len(list(tmp_path.iterdir())) == 1


def test_supports_window_lengths_beyond_uint8_range(spark):
    passage = generate_text(1, 400)
    rows = [
        (1, f"<{passage[:1299]}>"),
        (2, f"({passage})"),
        (3, f"[{passage[-1300:]}]"),
    ]
    assert_matches_brute_force(spark, rows, 1300)


def test_handles_edge_case_rows_and_empty_input(spark):
    split_passage_rows = [
        (20, generate_text(7, 30)[:150]),
        (21, generate_text(7, 60)[150:300]),
    ]
    assert_matches_brute_force(
        spark,
        [*EDGE_CASE_ROWS, *split_passage_rows, (22, generate_text(7, 9000)[-900:])],
        200,
    )
    assert_matches_brute_force(spark, [], 200)


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    rows = [
        (1, "one é shared passage à two"),
        (2, "three ĩ shared passage á four"),
        (3, None),
    ]
    deduplicated_df = remove_repeats(
        with_clashing_columns(make_documents_df(spark, rows)), min_bytes=12
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, "one  two"),
        (2, "three  four"),
        (3, None),
    ]
    assert_only_replaced(deduplicated_df)


def test_report_matches_brute_force_on_sample_data(spark):
    documents = read_sample_rows("documents")
    expected = []
    for row, spans in zip(
        documents, brute_force_repeat_spans([row["text"] for row in documents], 200)
    ):
        remaining_bytes = bytearray(row["text"].encode())
        original_size = len(remaining_bytes)
        for start, stop in reversed(spans):
            del remaining_bytes[start:stop]
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (
                row["doc_id"],
                original_size,
                original_size - len(remaining_bytes),
                len(spans),
                digest,
            )
        )
    report_df = queries.repeated_passages(spark, get_sample_data_dir("sf0.01"))
    assert [dtype for _, dtype in report_df.dtypes] == [*["bigint"] * 4, "string"]
    assert collect_sorted_rows(report_df) == sorted(expected)
