import numpy as np
import pytest
from pyspark.sql.functions import col

from starloom.llm import ball_tree, expected_sql, queries
from starloom.llm.ball_tree import NO_SCORE, BallTree
from starloom.llm.search import quantize, top_k_search
from tests.llm.corpora import with_clashing_columns
from tests.support import (
    assert_matches_sql,
    apply_column_function,
    create_df,
    collect_sorted_rows,
    get_sample_data_dir,
)

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in sorted(query_rows):
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    "spread", [2, 300, 10**9], ids=["many ties", "ordinary", "beyond doubles"]
)
def test_sharded_search_matches_brute_force(spark, spread):
    vectors = np.random.default_rng(spread).integers(-spread, spread, (300, 4))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    candidates_df = create_df(spark, VECTOR_SCHEMA, rows)
    queries_df = candidates_df.filter("vec_id % 20 = 0")
    top_k_df = top_k_search(
        queries_df, candidates_df, k=5, shard_rows=30, block_rows=6, leaf_rows=4
    )
    assert collect_sorted_rows(top_k_df) == list(brute_force_top_k(rows[::20], rows, 5))


def test_bounds_and_shared_score_thresholds_prune_leaves(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (32, 16))
    vectors = np.repeat(centres, 128, axis=0) + rng.integers(-20, 20, (4096, 16))
    tree = BallTree.build(np.arange(4096), vectors, leaf_rows=32)
    original_offer = ball_tree._Best.offer
    leaf_visits = []
    monkeypatch.setattr(
        ball_tree._Best,
        "offer",
        lambda *args: leaf_visits.append(original_offer(*args)),
    )

    *_, scores = tree.search(np.array([-1]), centres[:1], np.array([NO_SCORE]), k=3)
    assert scores.tolist() == sorted(vectors @ centres[0])[:-4:-1]
    baseline_visits = len(leaf_visits)
    assert baseline_visits < len(tree.leaves) / 2
    assert not tree.search(np.array([-1]), centres[:1], 2 * scores[:1], k=3)[0].size
    assert len(leaf_visits) - baseline_visits < baseline_visits


def test_handles_edge_case_vectors_and_empty_input(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [0, 0, 0]), (5, [-1, 5, 2])]
    invalid_rows = [(6, None), (7, [1, None]), (None, [9, 9]), (8, [2**40])]
    vectors_df = with_clashing_columns(
        create_df(spark, VECTOR_SCHEMA, [*valid_rows, valid_rows[0], *invalid_rows])
    )
    assert collect_sorted_rows(top_k_search(vectors_df, vectors_df, k=9)) == list(
        brute_force_top_k(valid_rows, valid_rows, 9)
    )
    assert collect_sorted_rows(top_k_search(vectors_df.limit(0), vectors_df, k=1)) == []
    assert collect_sorted_rows(top_k_search(vectors_df, vectors_df.limit(0), k=1)) == []


def test_quantize_rounds_down_and_maps_invalid_values_to_null(spark):
    vectors = [[0.5, -0.001], [float("nan"), float("-inf"), None, 1e30], None]
    quantized = apply_column_function(
        spark, lambda vector: quantize(vector, 256), "ARRAY<FLOAT>", vectors
    )
    assert quantized == [[128, -1], [None] * 4, None]


def test_report_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.1")
    report_df = queries.nearest_vectors(spark, data_dir)
    assert report_df.filter(col("rank") == 5).count() == 40
    assert_matches_sql(report_df, expected_sql.NEAREST_VECTORS, data_dir)
