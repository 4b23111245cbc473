import math
from collections import Counter

import pytest

from starloom.llm import queries
from starloom.llm.mixing import mix_sources
from starloom.session import using_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    with_clashing_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    get_final_plan,
    create_df,
    in_order,
    collect_sorted_rows,
    get_sample_data_dir,
)

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SOURCES = ["web"] * 900 + ["books"] * 90 + [None] * 10
ROWS = [(n, "word " * (1 + n % 9), source) for n, source in enumerate(SOURCES)]
TOKENS_BY_SOURCE = Counter(source for _, text, source in ROWS for _ in text.split())


@pytest.fixture(scope="module")
def corpus(spark):
    return create_df(spark, SCHEMA, ROWS)


@pytest.fixture(scope="module")
def mix(corpus):
    return mix_sources(corpus, target_entropy=0.8, max_repeats=100)


def test_weights_are_temperature_scaled_to_target_entropy(mix):
    ((exponent,),) = collect_sorted_rows(mix.select("exponent").distinct())
    weights = dict(collect_sorted_rows(mix.select("source", "weight").distinct()))
    normalizer = sum(n_tokens**exponent for n_tokens in TOKENS_BY_SOURCE.values())
    assert weights == pytest.approx(
        {
            source: n_tokens**exponent / normalizer
            for source, n_tokens in TOKENS_BY_SOURCE.items()
        }
    )
    entropy = -sum(weight * math.log(weight, 3) for weight in weights.values())
    assert 0.8 <= entropy < 0.8001


def test_full_epochs_plus_remainder_meet_quotas_within_one_document(mix):
    rows = mix.collect()
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    for source, source_tokens in TOKENS_BY_SOURCE.items():
        source_rows = [row for row in rows if row.source == source]
        quota = round(source_rows[0].weight * TOKENS_BY_SOURCE.total())
        assert 0 <= quota - sum(row.n_tokens for row in source_rows) < 9
        docs_per_epoch = Counter(row.epoch for row in source_rows)
        assert all(
            docs_per_epoch[epoch] == SOURCES.count(source)
            for epoch in range(quota // source_tokens)
        )


def test_blocks_stay_contiguous_and_are_reordered_each_epoch(mix):
    blocks = collect_sorted_rows(
        mix.where("source = 'books'").select("position", "epoch", "block").distinct()
    )
    assert len({(epoch, block) for _, epoch, block in blocks}) == len(blocks)
    block_orders = [
        [block for _, epoch, block in sorted(blocks) if epoch == target_epoch]
        for target_epoch in (0, 1)
    ]
    assert block_orders[0] != block_orders[1] and sorted(block_orders[0]) == sorted(
        block_orders[1]
    )
    assert mix.where("position NOT BETWEEN 0 AND 1").isEmpty()


def test_mix_avoids_python_udfs_and_is_independent_of_partitioning(corpus, mix):
    assert not any(
        keyword in get_final_plan(mix) for keyword in ("Python", "Pandas", "Arrow")
    )
    remixed_df = mix_sources(corpus.repartition(7), target_entropy=0.8, max_repeats=100)
    assert collect_sorted_rows(remixed_df.drop("weight")) == collect_sorted_rows(
        mix.drop("weight")
    )


def test_max_repeats_takes_precedence_over_target_entropy(corpus):
    capped_df = mix_sources(corpus, token_budget=7000, target_entropy=1, max_repeats=3)
    sampled_tokens = dict(
        collect_sorted_rows(capped_df.groupBy("source").sum("n_tokens"))
    )
    assert (
        3 * TOKENS_BY_SOURCE[None] - 9
        < sampled_tokens[None]
        <= 3 * TOKENS_BY_SOURCE[None]
    )
    assert sum(sampled_tokens.values()) == pytest.approx(7000, abs=27)
    with pytest.raises(ValueError, match="cannot fill"):
        mix_sources(corpus, token_budget=4 * TOKENS_BY_SOURCE.total(), max_repeats=3)


def test_single_source_returns_each_non_blank_document_once(spark):
    documents_df = create_df(spark, SCHEMA, [(*row, None) for row in EDGE_CASE_ROWS])
    mix_df = mix_sources(with_clashing_columns(documents_df))
    expected = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
    assert collect_sorted_rows(mix_df.select("doc_id", "text")) == in_order(expected)
    assert_only_replaced(
        mix_df, "n_tokens", "weight", "exponent", "epoch", "block", "position"
    )
    assert collect_sorted_rows(mix_sources(documents_df.limit(0))) == []


def test_skew_join_gives_same_mix_when_sources_cannot_be_broadcast(spark, corpus, mix):
    with using_settings(spark, LARGE_DATA_CONF):
        remixed_df = mix_sources(corpus, target_entropy=0.8, max_repeats=100)
        assert "skew=true" in get_final_plan(remixed_df)
        assert collect_sorted_rows(remixed_df.drop("weight")) == collect_sorted_rows(
            mix.drop("weight")
        )


def test_uses_precomputed_token_counts(corpus):
    counted_df = corpus.selectExpr("*", "if(source = 'web', 2, NULL) AS size")
    assert mix_sources(counted_df, token_budget=100, token_column="size").count() == 50


def test_balanced_sources_are_sampled_for_one_epoch(spark):
    mix_df = queries.source_mix(spark, get_sample_data_dir("sf0.01"))
    assert collect_sorted_rows(mix_df.select("doc_id", "epoch")) == [
        (doc_id, 0) for doc_id in range(1000)
    ]
