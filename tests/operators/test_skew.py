import pytest
from pyspark.sql import functions as F

from starloom.operators.merges import get_first_per_key
from starloom.operators.ranking import descending_sort_order, top_k_per_group
from starloom.operators.skew import (
    find_hot_keys,
    pad_unmatched_parents,
    repartition_for_skew_join,
)
from starloom.session import using_settings
from tests.support import LARGE_DATA_CONF, get_final_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 accounts for a third of the rows."""
    df = spark.range(0, 9000, numPartitions=6)
    return df.selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS payload"
    )


def test_finds_hot_keys_above_skew_threshold(skewed):
    assert collect_sorted_rows(find_hot_keys(skewed, ["key"])) == [(0,)]
    assert collect_sorted_rows(find_hot_keys(skewed.replace(0, None), ["key"])) == [
        (None,)
    ]
    assert collect_sorted_rows(find_hot_keys(skewed, ["key"], shares=2)) == []
    assert collect_sorted_rows(find_hot_keys(skewed.filter("false"), ["key"])) == []


def test_repartitioning_aggregate_enables_skew_join(spark, skewed):
    candidates_df = spark.range(4000).selectExpr("id % 1000 AS key", "id AS choice")
    first_per_key_df = get_first_per_key(candidates_df, ["key"], ["choice"])
    with using_settings(spark, LARGE_DATA_CONF):
        joined_df = skewed.join(
            repartition_for_skew_join(first_per_key_df), "key", "left"
        )
        assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.filter("choice = key").count() == 9000


def test_padded_inner_join_matches_left_join_and_handles_skew(spark, skewed):
    parents_df = spark.range(-5, 500).selectExpr("id AS key", "id * 2 AS size")
    with using_settings(spark, LARGE_DATA_CONF):
        joined_df = parents_df.join(
            pad_unmatched_parents(skewed, parents_df, "key"), "key"
        )
        assert "skew=true" in get_final_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        parents_df.join(skewed, "key", "left")
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(skewed):
    top_k_df = top_k_per_group(skewed, ["key"], descending_sort_order("payload"), 2)
    assert ", 2, Partial" in get_final_plan(top_k_df)
    max_per_key_df = skewed.groupBy("key").agg(F.max("payload"))
    assert collect_sorted_rows(
        top_k_df.filter("position = 1").drop("position")
    ) == collect_sorted_rows(max_per_key_df)
