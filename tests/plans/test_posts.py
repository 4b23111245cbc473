import json
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, size, transform, when

from starloom.plans.posts import annotations, proper_nouns, queries
from starloom.plans.posts.fields import FORUM_POSTS, flatten, read_posts
from starloom.plans.posts.tagging import make_model_tagger, train_model
from starloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_duckdb_sql,
    get_sample_data_dir,
    write_file,
)

TOKENS_SQL = """
    SELECT post_id, generate_subscripts(tokens, 1)::INT AS position, unnest(tokens) AS token,
           unnest(if(len(pos) = len(tokens), pos, [])).result AS label
    FROM (
        SELECT *, [t FOR t IN string_split(data.title, ' ') IF t <> ''] AS tokens FROM forum_posts
    )
"""


@pytest.fixture
def post_files(tmp_path):
    def make_post_json(post_id, title, tags=None):
        pos = tags and [{"result": tag} for tag in tags]
        return json.dumps({"post_id": post_id, "data": {"title": title}, "pos": pos})

    return write_file(
        tmp_path / "posts.json",
        make_post_json(1, "Ada met Bo", ["NNP", "VBD", "NNP"]),
        make_post_json(2, "Bo left  Ada.", ["NNP", None, "NNP"]),
        make_post_json(3, '"Ada" met Ada, '),
        make_post_json(4, None),
    )


@pytest.mark.parametrize(("tables", "least"), [("sf0.01", 0.92), ("sf0.1", 0.95)])
def test_tagger_meets_minimum_accuracy_on_held_out_tokens(spark, tables, least):
    tagged_rows = collect_sorted_rows(
        queries.post_tag_words(spark, get_sample_data_dir(tables))
    )
    predicted_tags = {
        (post_id, position): tag for post_id, position, _, tag in tagged_rows
    }
    sql = f"FROM ({TOKENS_SQL}) WHERE post_id % 5 = 0 AND label IS NOT NULL"
    held_out = run_duckdb_sql(sql, get_sample_data_dir(tables)).to_pylist()
    num_correct = sum(
        predicted_tags[row["post_id"], row["position"]] == row["label"]
        for row in held_out
    )
    assert num_correct / len(held_out) >= least


def test_tags_every_token_without_label_leakage(spark, awkward_dir, tmp_path):
    tagged_df = queries.post_tag_words(spark, awkward_dir)
    all_tokens_sql = f"SELECT * EXCLUDE (label) FROM ({TOKENS_SQL})"
    assert_matches_sql(tagged_df.dropna().drop("tag"), all_tokens_sql, awkward_dir)
    corrupted_labels = transform(
        "pos", lambda annotation: annotation.withField("result", lit("WRONG"))
    )
    read_table(spark, awkward_dir, FORUM_POSTS).withColumn(
        "pos", when(col("post_id") % 5 == 0, corrupted_labels).otherwise(col("pos"))
    ).write.parquet(str(tmp_path / "forum_posts.parquet"))
    assert collect_sorted_rows(
        queries.post_tag_words(spark, str(tmp_path))
    ) == collect_sorted_rows(tagged_df)


def test_model_trained_without_labels_predicts_null_tags(spark, post_files):
    posts_df = read_posts(spark, post_files).filter("pos IS NULL")
    tagged_df = make_model_tagger(train_model(posts_df))(posts_df)
    assert collect_sorted_rows(tagged_df.select("word", "tag")) == [
        ("Ada", None),
        ("Ada", None),
        ("met", None),
    ]


def test_model_trained_on_single_tag_predicts_it_for_every_token(spark, post_files):
    posts_df = read_posts(spark, post_files)
    tagged_df = make_model_tagger(train_model(posts_df.filter("post_id = 2")))(posts_df)
    assert collect_sorted_rows(tagged_df.groupBy("tag").count()) == [("NNP", 9)]


def test_counts_proper_nouns_with_saved_model(spark, post_files, tmp_path):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "counts")
    proper_nouns.train_and_save_model(spark, post_files, model_path)
    proper_nouns.write_proper_noun_counts(spark, post_files, model_path, output_path)
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("Ada", 4),
        ("Bo", 2),
    ]


def test_counts_proper_nouns_with_custom_python_model(spark, post_files):
    def load_model():
        return lambda tokens: ["NNPS"] + ["NN"] * (len(tokens) - 1)

    counts_df = proper_nouns.count_with_own_model(spark, post_files, load_model)
    assert collect_sorted_rows(counts_df) == [("Ada", 2), ("Bo", 1)]


def test_annotations_are_stored_for_every_post_and_can_be_counted(
    spark, post_files, tmp_path
):
    def load_model():
        return lambda words: ["NNP" if word.istitle() else "X" for word in words]

    output_path = str(tmp_path / "annotations")
    annotations.annotate_files(spark, post_files, load_model, output_path)
    lengths_df = spark.read.parquet(output_path).select("post_id", size("pos"))
    assert collect_sorted_rows(lengths_df) == [(1, 3), (2, 3), (3, 3), (4, 0)]
    counts_df = annotations.stored_proper_nouns(spark, output_path)
    assert collect_sorted_rows(counts_df) == [('"Ada"', 1), ("Ada", 3), ("Bo", 2)]
    with pytest.raises(Exception, match="gave 1 tags for 3 words"):
        annotations.annotate(
            read_posts(spark, post_files), lambda: lambda _: ["X"]
        ).collect()


def test_saved_model_finds_proper_nouns_in_held_out_posts(spark, tmp_path):
    posts_df = read_table(spark, get_sample_data_dir("sf0.1"), FORUM_POSTS).filter(
        "pos IS NOT NULL"
    )
    held_out_df = posts_df.filter("post_id % 5 = 0")
    posts_df.filter("post_id % 5 <> 0").write.json(f"{tmp_path}/seen")
    held_out_df.drop("pos").write.json(f"{tmp_path}/unseen")
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "counts")
    proper_nouns.train_and_save_model(spark, f"{tmp_path}/seen", model_path)
    proper_nouns.write_proper_noun_counts(
        spark, f"{tmp_path}/unseen", model_path, output_path
    )
    predicted = Counter(dict(collect_sorted_rows(spark.read.parquet(output_path))))
    expected = Counter(
        dict(collect_sorted_rows(proper_nouns.count_tagged_words(held_out_df)))
    )
    assert (predicted & expected).total() >= 0.9 * max(
        predicted.total(), expected.total()
    )


def test_flatten_skips_nulls_in_arrays(spark, post_files):
    flat_df = flatten(
        read_posts(spark, post_files), {"id": "post_id", "tags": "pos.result"}
    )
    assert collect_sorted_rows(flat_df) == [
        (1, "NNP VBD NNP"),
        (2, "NNP NNP"),
        (3, None),
        (4, None),
    ]


def test_flatten_resolves_map_keys(spark):
    df = spark.sql("SELECT map('word', 'Ada') AS metadata")
    flat_df = flatten(df, {"word": "metadata.word", "absent": "metadata.lemma"})
    assert collect_sorted_rows(flat_df) == [("Ada", None)]


def test_preview_returns_five_distinct_posts(spark, awkward_dir):
    posts = run_duckdb_sql(
        "SELECT post_id, data.title, data.author FROM forum_posts", awkward_dir
    )
    preview_rows = collect_sorted_rows(queries.post_preview(spark, awkward_dir))
    assert (
        len(preview_rows)
        == len(set(preview_rows) & set(zip(*posts.to_pydict().values())))
        == 5
    )
