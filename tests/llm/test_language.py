import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.language import ProfileSpace, identify_language, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows, get_sample_data_dir

LABELLED_SCHEMA = "text STRING, lang STRING"
# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {"ab": "abc def gh", "ba": "cba fed hg", "el": "κα λο μι"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    rows += [(None, "null text"), ("123", "no letters"), (generate_text(1, 30), None)]
    return train_language_model(
        with_clashing_columns(create_df(spark, LABELLED_SCHEMA, rows))
    )


def test_profile_is_weighted_sum_of_trigram_vectors():
    space = ProfileSpace(256)
    texts = ["Abab abab, b", "", "É"]
    for text, profile in zip(texts, space.bundle(texts, np.arange(3))):
        padded_words = [f"\0{word}\0" for word in re.findall(r"\w+", text.lower())]
        trigram_counts = Counter(
            word[i : i + 3] for word in padded_words for i in range(len(word) - 2)
        )
        expected = sum(
            math.ceil(math.sqrt(count))
            * space.bind(np.array([list(map(ord, trigram))]))[0]
            for trigram, count in trigram_counts.items()
        )
        assert (profile == expected).all()


def test_binding_is_sensitive_to_letter_order():
    forward_vector, reversed_vector = ProfileSpace().bind(
        np.array([[97, 98, 99], [99, 98, 97]])
    )
    assert set(forward_vector) == {-1, 1} and abs(
        forward_vector @ reversed_vector
    ) < 0.1 * len(forward_vector)


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    assert model.languages == tuple(SYLLABLES)
    rows = [
        (generate_text(9, 4, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    rows.append(
        (
            generate_text(1, 300, SYLLABLES["ab"])
            + generate_text(1, 60_000, SYLLABLES["ba"]),
            "ba",
        )
    )
    predictions_df = identify_language(create_df(spark, LABELLED_SCHEMA, rows), model)
    assert predictions_df.filter("lang_pred = lang AND score > 0.5").count() == len(
        rows
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_language(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)), model
    )
    undetermined_df = predictions_df.filter("lang_pred = 'und'").select(
        "doc_id", "score"
    )
    assert collect_sorted_rows(undetermined_df) == [
        (doc_id, 0.0) for doc_id in (1, 2, 3, 4, None)
    ]
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert_only_replaced(predictions_df, "lang_pred", "score")
    assert (
        collect_sorted_rows(identify_language(make_documents_df(spark, []), model))
        == []
    )


def test_handles_ties_empty_training_set_and_language_limit(spark):
    tied_df = create_df(spark, LABELLED_SCHEMA, [("same", "zz"), ("same", "aa")])
    assert train_language_model(tied_df).predict(["same"])[0] == ["aa"]
    untrained_model = train_language_model(tied_df.limit(0))
    assert (
        collect_sorted_rows(
            identify_language(tied_df, untrained_model).select("lang_pred")
        )
        == [("und",)] * 2
    )
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(tied_df, max_languages=1)


def test_report_is_accurate_on_held_out_documents(spark):
    lang_by_id = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    rows = queries.document_languages(spark, get_sample_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
