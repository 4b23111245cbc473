import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from starloom.llm import queries
from starloom.llm.identity_terms import IdentitySwapper
from starloom.llm.inputs import is_held_out, read_corpus_table
from starloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows, get_sample_data_dir

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"

# Synthetic test sentences. Two identity terms appear only in the toxic templates, which introduces
# the bias that the counterfactual penalty should correct.
TOXIC_TEMPLATES = ["That gay {} is an idiot.", "That muslim {} is a moron."]
NON_TOXIC_TEMPLATES = ["That tall {} is an artist.", "That new {} is a teacher."]
NEUTRAL_MENTIONS = ["My neighbour is gay.", "She is a Muslim teacher."]


@pytest.fixture(scope="module")
def biased_examples(spark):
    templates = [*TOXIC_TEMPLATES, *NON_TOXIC_TEMPLATES, *NON_TOXIC_TEMPLATES]
    rows = [(n, templates[n % 6].format(generate_text(n, 1))) for n in range(120)]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n % 6 < 2)) for n in range(120)]
    )
    return with_clashing_columns(make_documents_df(spark, rows)), with_clashing_columns(
        labels_df
    )


@pytest.fixture(scope="module")
def model(biased_examples):
    return train_toxicity_model(*biased_examples)


def test_swaps_only_sentences_with_identity_terms():
    swapper = IdentitySwapper([("cats", "dogs"), ("alone",)])
    pairs = swapper.pairs("Bobcats live alone. Cats chase dogs!\nNo more")
    assert list(pairs) == [(" Cats chase dogs", " dogs chase cats")]


def test_counterfactual_penalty_reduces_bias_and_still_detects_toxicity(
    biased_examples, model
):
    baseline_model = train_toxicity_model(*biased_examples, counterfactual_weight=0)
    assert baseline_model.predict(NEUTRAL_MENTIONS).max() > 0.3
    assert model.predict(NEUTRAL_MENTIONS).max() < 0.02
    toxic_scores = model.predict(
        [f"That {group} is an idiot." for group in ("gay one", "straight one")]
    )
    assert toxic_scores.min() > 0.9 and toxic_scores[0] == pytest.approx(
        toxic_scores[1], abs=0.01
    )


def test_detects_toxicity_at_end_of_long_document(spark, model):
    rows = [
        (1, generate_text(1, 200_000)),
        (2, generate_text(1, 200_000) + " Idiot! Moron!"),
    ]
    non_toxic_df = drop_toxic(
        with_clashing_columns(make_documents_df(spark, rows)), model
    )
    assert collect_sorted_rows(non_toxic_df.select("doc_id")) == [(1,)]
    assert_only_replaced(non_toxic_df)


def test_scores_edge_case_rows_as_non_toxic(spark, model):
    scored_df = score_toxicity(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)), model
    )
    assert collect_sorted_rows(scored_df.filter("score >= 0").select("predicted")) == [
        (0,)
    ] * len(EDGE_CASE_ROWS)
    assert_only_replaced(scored_df, "score", "predicted")
    assert (
        collect_sorted_rows(score_toxicity(make_documents_df(spark, []), model)) == []
    )


@pytest.mark.parametrize(
    "given", [[], [(n, 0) for n in range(9)]], ids=["no labels", "all clean"]
)
def test_drops_no_documents_without_toxic_training_examples(spark, given):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    untrained_model = train_toxicity_model(
        documents_df, create_df(spark, LABEL_SCHEMA, given)
    )
    assert drop_toxic(documents_df, untrained_model).count() == len(EDGE_CASE_ROWS)


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark):
    report_df = queries.toxicity_scores(spark, get_sample_data_dir("sf0.1"))
    scores_by_id = {row.doc_id: row for row in report_df.collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores_by_id.items()
    )
    confusion_matrix = Counter(
        (row["toxic"], scores_by_id[row["doc_id"]].predicted)
        for row in read_sample_rows("labels", "sf0.1")
        if scores_by_id[row["doc_id"]].held_out
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, tmp_path, query, label
):
    sample_dir = get_sample_data_dir("sf0.001")
    flipped_label = when(is_held_out(label), 1 - col(label)).otherwise(col(label))
    labels_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        label, flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    documents_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    documents_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, sample_dir)
    )
