import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import expected_sql, queries
from starloom.llm.digest_array import DigestArray, lookup_entries
from starloom.llm.url_filter import UrlRules, classify_urls
from tests.llm.corpora import assert_only_replaced, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    create_df,
    in_order,
    collect_sorted_rows,
    get_sample_data_dir,
)

RULE_SCHEMA = "rule STRING, verdict STRING"

# All hosts and URLs are synthetic test data.
RULES = [
    ("test/", "block"),
    ("Shop.test/en/", "allow"),
    ("a.test/", "allow"),
    ("test/xy", "block"),
    ("ads.example", "allow"),
    ("ads.example", "block"),
    (None, "block"),
    ("", "block"),
    ("/", "block"),
    ("example/", None),
    ("example/", "perhaps"),
]
LONG_HOST = "a." * 50_000 + "test"
LONG_PATH = "/" + "p" * 100_000
CASES = [
    (
        "https://WWW.Shop.test/en/1?x#y",
        "www.shop.test",
        "/en/1",
        "shop.test/en/",
        "allow",
    ),
    ("https://shop.test/EN/1", "shop.test", "/EN/1", "test/", "block"),
    ("https://myshop.test/en/1", "myshop.test", "/en/1", "test/", "block"),
    ("https://shop.test", "shop.test", "", None, "allow"),
    ("https://shop.test:80/en/", "shop.test:80", "/en/", None, "allow"),
    ("http://a.test/xyz", "a.test", "/xyz", "a.test/", "allow"),
    ("http://ads.example?to=http://b.test/", "ads.example", "", "ads.example", "block"),
    ("http://É.example/a\nb#c", "É.example", "/a\nb", None, "allow"),
    ("file:///test/", "", "/test/", None, "allow"),
    ("shop.test/en/", "", "", None, "allow"),
    (f"x://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "a.test/", "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return with_clashing_columns(
        create_df(spark, "url STRING", [case[:1] for case in CASES])
    )


def test_longest_matching_rule_takes_precedence(spark, pages):
    rules = UrlRules.build(create_df(spark, RULE_SCHEMA, RULES))
    classified_df = classify_urls(pages, rules)
    assert collect_sorted_rows(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == in_order(CASES)
    assert_only_replaced(classified_df, "host", "path", "rule", "verdict")
    assert "Exchange" not in get_final_plan(classified_df)
    assert collect_sorted_rows(classify_urls(pages.limit(0), rules)) == []


def test_join_fallback_for_oversized_rules_returns_same_verdicts(spark, pages):
    rules_df = create_df(spark, RULE_SCHEMA, RULES)
    classified_df = classify_urls(pages, UrlRules.build(rules_df, max_bytes=0))
    assert collect_sorted_rows(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == in_order(CASES)
    assert_only_replaced(classified_df, "host", "path", "rule", "verdict")
    assert classified_df.dtypes == classify_urls(pages, UrlRules.build(rules_df)).dtypes
    plan = get_final_plan(classified_df)
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_uses_default_verdict_without_rules(spark, pages):
    classified_df = classify_urls(
        pages, UrlRules.build(create_df(spark, RULE_SCHEMA, [])), default="block"
    )
    assert collect_sorted_rows(classified_df.select("rule", "verdict")) == [
        (None, "block")
    ] * len(CASES)


def test_resolves_digest_collisions_by_key():
    entries = pa.record_batch(
        {"digest": [-5, 7, 7, 9], "key": list("abcd"), "value": [1, 2, 3, 4]}
    )
    assert lookup_entries(
        entries, np.array([7, 7, 9, 8]), pa.array(["c", "x", "a", "d"])
    ) == {"c": 3}


def test_digest_array_shards_across_files_and_enforces_size_limit(spark):
    entries_df = spark.range(0, 4000, 2).selectExpr("string(id) AS key", "id AS value")
    array = DigestArray.build(entries_df, max_bytes=1 << 20, part_bytes=5000)
    assert len(array.files) == 5
    assert array.look_up(list(map(str, range(4000)))) == {
        str(n): n for n in range(0, 4000, 2)
    }
    with pytest.raises(ValueError, match="more than 1000 bytes"):
        DigestArray.build(entries_df, max_bytes=1000)


def test_url_verdicts_match_reference_sql(spark):
    sample_dir = get_sample_data_dir("sf0.1")
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), expected_sql.URL_VERDICTS, sample_dir
    )
