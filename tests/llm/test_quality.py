import zlib

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.boosting import BoostingConfig
from starloom.llm.documents import sample_labelled_documents
from starloom.llm.quality import (
    FEATURE_NAMES,
    extract_document_features,
    score_quality,
    train_quality_model,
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

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40 + n).replace(" ", " " if n % 2 else "### "))
        for n in range(40)
    ]
    labels_df = create_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(40)])
    return train_quality_model(
        *map(with_clashing_columns, (make_documents_df(spark, rows), labels_df))
    )


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > -0.2)).astype(int)
    ensemble = BoostingConfig(trees=30).fit(samples[:2000], labels[:2000])
    assert ((ensemble.predict(samples[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    nodes_per_tree = 2 ** (ensemble.depth + 1) - 1
    for sample in samples[:20]:
        logit = ensemble.prior
        for root in range(0, len(ensemble.values), nodes_per_tree):
            node = 0
            while 2 * node + 1 < nodes_per_tree:
                goes_right = (
                    sample[ensemble.features[root + node]]
                    > ensemble.thresholds[root + node]
                )
                node = 2 * node + 1 + goes_right
            logit += ensemble.values[root + node]
        assert ensemble.predict(sample[None])[0] == pytest.approx(
            1 / (1 + np.exp(-logit))
        )


def test_extracts_features_from_short_text():
    features = dict(
        zip(FEATURE_NAMES, extract_document_features(["Go go on.\n##"])[0], strict=True)
    )
    expected = {
        "bytes": 12,
        "symbols": 2 / 12,
        "doubled_words": 1 / 4,
        "finished_lines": 1 / 2,
    }
    assert {name: features[name] for name in expected} == expected


def test_scores_full_text_without_shuffle(spark, model):
    rows = [
        (1, generate_text(99, 60)),
        (2, generate_text(99, 60) + generate_text(98, 9000).replace(" ", "### ")),
    ]
    scored_df = score_quality(make_documents_df(spark, rows), model)
    assert collect_sorted_rows(scored_df.select("doc_id", "predicted")) == [
        (1, 1),
        (2, 0),
    ]
    assert "Exchange" not in get_final_plan(scored_df)


def test_scores_all_edge_case_rows(spark, model):
    scored_df = score_quality(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)), model
    )
    scores = [(row.text or "", row.score) for row in scored_df.collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len(set(scores)) == len(dict(scores))
    assert_only_replaced(scored_df, "score", "predicted")
    assert collect_sorted_rows(score_quality(make_documents_df(spark, []), model)) == []


def test_untrained_model_scores_one_half_and_threshold_is_inclusive(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS[:5])
    untrained_model = train_quality_model(
        documents_df, create_df(spark, LABEL_SCHEMA, [])
    )
    scored_df = score_quality(documents_df, untrained_model, threshold=0.5)
    assert set(collect_sorted_rows(scored_df.select("score", "predicted"))) == {
        (0.5, 1)
    }


def test_labelled_sample_respects_limit_and_deduplicates_by_id(spark):
    documents_df = make_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (3, 7), (None, 1), (9, 1)]
    labels_df = create_df(spark, LABEL_SCHEMA, label_rows)
    assert collect_sorted_rows(
        sample_labelled_documents(documents_df, labels_df, "quality", 9)
    ) == [(1, "a", 1), (2, None, 0)]
    assert sample_labelled_documents(documents_df, labels_df, "quality", 1).count() == 1


def test_report_is_accurate_on_held_out_documents(spark):
    report_df = queries.quality_scores(spark, get_sample_data_dir("sf0.1"))
    scored_by_id = {row.doc_id: row for row in report_df.collect()}
    assert len(scored_by_id) == 10_000
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    labels = [
        row
        for row in read_sample_rows("labels", "sf0.1")
        if scored_by_id[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [scored_by_id[row["doc_id"]].predicted == row["quality"] for row in labels]
        )
        > 0.98
    )
