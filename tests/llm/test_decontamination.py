import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.alignment import align, compute_score_upper_bounds
from starloom.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import (
    get_final_plan,
    create_df,
    collect_sorted_rows,
    get_sample_data_dir,
)

BENCHMARK_ITEMS = {
    1: generate_text(101, 40),
    2: generate_text(102, 14),
    3: generate_text(103, 900),
    4: "Is it so?",
    5: "Yes",
}


def make_benchmark_df(spark, rows):
    return create_df(spark, "item_id BIGINT, text STRING", rows)


def wrap_in_filler_text(seed, passage):
    return f"{generate_text(seed, 70)} {passage} {generate_text(seed + 500, 70)}"


def compute_reference_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal = prev_row[i] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[i + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=15)] * 2)
def test_alignment_matches_reference_smith_waterman(item, passage):
    (score,), (start,), (stop,) = align(
        np.array([[*item, 8, 8]]), np.array([[*passage, 9]])
    )
    assert (
        score
        == compute_reference_score(item, passage)
        == compute_reference_score(item, passage[start:stop])
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 7), min_size=1, max_size=15)] * 2)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    (upper_bound,) = compute_score_upper_bounds(
        np.array([item], np.uint64), np.array([passage], np.uint64)
    )
    assert (
        compute_reference_score(item, passage)
        <= upper_bound
        <= 2 * sum(word in item for word in passage)
    )


@pytest.mark.parametrize("block_characters", [10**6, 300])
def test_detects_edited_copies_and_ignores_incidental_overlaps(spark, block_characters):
    words = BENCHMARK_ITEMS[1].split()
    passages = {
        1: BENCHMARK_ITEMS[1],
        2: ",\n".join(words).upper(),
        3: " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words)),
        4: " ".join(
            word + " well" * (i % 5 == 0) for i, word in enumerate(words) if i % 7
        ),
        5: " ".join(words[20:] + words[:20]),
        6: f"{BENCHMARK_ITEMS[2]} {' '.join(BENCHMARK_ITEMS[3].split()[490:510])} is it so",
        7: " ".join(words[:7]),
        8: " ".join(reversed(words)),
        9: "Yes, is it not so?",
    }
    documents_df = make_documents_df(
        spark, [(n, wrap_in_filler_text(n, text)) for n, text in passages.items()]
    )
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS.items())
    matches_df = find_benchmark_matches(
        documents_df, benchmark_df, block_characters=block_characters
    )
    expected_pairs = [*((n, 1) for n in range(1, 6)), (6, 2), (6, 3), (6, 4)]
    assert collect_sorted_rows(matches_df.select("doc_id", "item_id")) == expected_pairs
    exact_match = matches_df.filter("doc_id = 1").first()
    assert (
        wrap_in_filler_text(1, BENCHMARK_ITEMS[1])[exact_match.start : exact_match.stop]
        == BENCHMARK_ITEMS[1]
    )
    assert (exact_match.score, exact_match.similarity) == (80, 1.0)
    clean_df = drop_contaminated(
        documents_df, benchmark_df, block_characters=block_characters
    )
    assert collect_sorted_rows(clean_df.select("doc_id")) == [(7,), (8,), (9,)]


def test_drops_all_copies_of_leaked_item_without_shuffle(spark):
    edited_text = " ".join(
        "other" if i % 5 == 4 else word
        for i, word in enumerate(BENCHMARK_ITEMS[1].split())
    )
    rows = [
        (n, wrap_in_filler_text(n, edited_text if n % 3 else "clean"))
        for n in range(200, 290)
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS.items()),
    )
    assert collect_sorted_rows(clean_df) == [row for row in rows if row[0] % 3 == 0]
    assert "Exchange" not in get_final_plan(clean_df)


@pytest.mark.parametrize("copies", [1, 11, 2000])
def test_detects_excerpts_and_heavy_edits_regardless_of_copy_count(spark, copies):
    # Synthetic leaks. The edited copy preserves only one trigram of the original.
    excerpt = BENCHMARK_ITEMS[3].split()[490:510]
    edited_words = [
        "other" if i and i % 3 == 0 else word
        for i, word in enumerate(BENCHMARK_ITEMS[1].split())
    ]
    phrase = BENCHMARK_ITEMS[3].split()[40:45]
    passages = [" ".join(words) for words in (excerpt, edited_words, phrase)]
    rows = [
        (n, wrap_in_filler_text(1000 + n, passages[n % 3])) for n in range(3 * copies)
    ]
    documents_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS.items())
    matches_df = find_benchmark_matches(documents_df, benchmark_df).select(
        "doc_id", "item_id"
    )
    assert collect_sorted_rows(matches_df) == [
        (n, 1 if n % 3 else 3) for n, _ in rows if n % 3 < 2
    ]
    assert (
        collect_sorted_rows(drop_contaminated(documents_df, benchmark_df)) == rows[2::3]
    )


@pytest.mark.parametrize(
    "max_copied_bytes", [10**9, 30_000, 0], ids=["all", "some", "none"]
)
def test_searches_all_blocks_regardless_of_max_copied_bytes(spark, max_copied_bytes):
    items = [(n, generate_text(n, 30)) for n in range(700, 724)]
    clean_rows = [(n, generate_text(n, 100)) for n in range(3)]
    documents_df = make_documents_df(
        spark, [*clean_rows, *((n, wrap_in_filler_text(1, text)) for n, text in items)]
    )
    benchmark_df = make_benchmark_df(spark, items)
    size_options = {"block_characters": 2000, "max_copied_bytes": max_copied_bytes}
    matches_df = find_benchmark_matches(documents_df, benchmark_df, **size_options)
    assert collect_sorted_rows(matches_df.select("doc_id", "item_id")) == [
        (n, n) for n, _ in items
    ]
    clean_df = drop_contaminated(documents_df, benchmark_df, **size_options)
    assert collect_sorted_rows(clean_df) == clean_rows
    assert ("Join" in get_final_plan(clean_df)) == (max_copied_bytes < 10**9)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[1]),
        (8, BENCHMARK_ITEMS[2]),
        (8, BENCHMARK_ITEMS[2]),
        (9, f"{generate_text(1, 50_000)} {BENCHMARK_ITEMS[2]}"),
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    )
    items = [
        (None, BENCHMARK_ITEMS[1]),
        (7, BENCHMARK_ITEMS[2]),
        (2, BENCHMARK_ITEMS[2]),
        (2, BENCHMARK_ITEMS[2]),
        (3, None),
        (4, ""),
    ]
    flagged_df = flag_contaminated(documents_df, make_benchmark_df(spark, items))
    assert collect_sorted_rows(
        flagged_df.filter("contaminated").select("doc_id", "n_items", "item_id")
    ) == [
        (8, 2, 2),
        (8, 2, 2),
        (9, 2, 2),
        (None, 1, None),
    ]
    assert_only_replaced(flagged_df, "contaminated", "n_items", "item_id", "similarity")
    clean_df = drop_contaminated(documents_df, make_benchmark_df(spark, items))
    assert collect_sorted_rows(
        clean_df.select("doc_id", "text")
    ) == collect_sorted_rows(make_documents_df(spark, EDGE_CASE_ROWS))
    assert_only_replaced(clean_df)


def test_handles_empty_corpus_or_benchmark(spark):
    documents_df = make_documents_df(spark, [(1, BENCHMARK_ITEMS[1])])
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS.items())
    assert collect_sorted_rows(
        drop_contaminated(documents_df, benchmark_df.limit(0))
    ) == [(1, BENCHMARK_ITEMS[1])]
    assert (
        collect_sorted_rows(flag_contaminated(documents_df.limit(0), benchmark_df))
        == []
    )


def test_report_flags_sample_documents_containing_benchmark_items(spark):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, read_sample_rows("benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_sample_rows("documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    report_df = queries.benchmark_contamination(spark, get_sample_data_dir("sf0.01"))
    assert any(expected.values())
    assert (
        dict(collect_sorted_rows(report_df.select("doc_id", "contaminated")))
        == expected
    )
