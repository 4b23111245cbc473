from decimal import Decimal

import pytest

from starloom import TableSpec
from starloom.operators.constraints import validate_and_reload, with_rejection_reasons
from starloom.operators.profiling import (
    count_missing,
    describe,
    estimate_distinct_counts,
)
from starloom.operators.quality import (
    DataQualityError,
    check_columns,
    check_foreign_key,
    check_has_rows,
    check_unique_key,
    enforce_checks,
)
from tests.support import create_df, collect_sorted_rows

PRICES_SPEC = TableSpec(
    "prices", "id INT NOT NULL, name VARCHAR(3) NOT NULL, price DECIMAL(4,2)"
)


@pytest.fixture
def pairs(spark):
    return create_df(
        spark, "a INT, b STRING", [(1, "x"), (1, "x"), (0, ""), (-2, None)]
    )


def test_enforce_checks_reports_all_failures_with_counts(pairs):
    report_df = check_columns(pairs, not_null=["a", "b"], non_negative=["a"])
    assert collect_sorted_rows(report_df) == [
        ("has_rows", "*", 4, True),
        ("non_negative", "a", 1, False),
        ("not_null", "a", 0, True),
        ("not_null", "b", 1, False),
    ]
    with pytest.raises(
        DataQualityError, match="not_null, column_name=b, observed=1; .*non_negative"
    ):
        enforce_checks(report_df)


def test_enforce_checks_reports_empty_table_name(pairs):
    assert collect_sorted_rows(enforce_checks(check_has_rows({"full": pairs}))) == [
        ("full", 4, True)
    ]
    with pytest.raises(DataQualityError, match="table_name=bare"):
        enforce_checks(check_has_rows({"full": pairs, "bare": pairs.limit(0)}))


def test_key_checks_support_composite_keys(spark, pairs):
    parent_df = create_df(spark, "p INT, q STRING", [(0, ""), (0, ""), (1, "X")])
    assert collect_sorted_rows(check_unique_key("k", pairs, ["a", "b"])) == [
        ("k", 4, 1, 2, 1, False)
    ]
    report_df = check_foreign_key("k", pairs, parent_df, {"a": "p", "b": "q"})
    assert collect_sorted_rows(report_df) == [("k", 3, 2, 1, False)]


def test_reports_return_zero_counts_for_empty_table(pairs):
    empty_df = pairs.filter("a > 5")
    assert collect_sorted_rows(check_unique_key("k", empty_df, ["a"])) == [
        ("k", 0, 0, 0, 0, True)
    ]
    assert collect_sorted_rows(check_foreign_key("k", empty_df, pairs, {"a": "a"})) == [
        ("k", 0, 0, 0, True)
    ]
    assert collect_sorted_rows(count_missing(empty_df)) == [
        ("a", 0, 0, 0),
        ("b", 0, 0, 0),
    ]
    assert collect_sorted_rows(estimate_distinct_counts(empty_df)) == [
        ("a", 0, 0),
        ("b", 0, 0),
    ]
    assert collect_sorted_rows(describe(empty_df)) == [
        (name, 0, *[None] * 6) for name in "ab"
    ]


def test_distinct_estimates_are_within_tolerance_and_include_empty_strings(
    spark, pairs
):
    assert collect_sorted_rows(estimate_distinct_counts(pairs)) == [
        ("a", 4, 3),
        ("b", 3, 2),
    ]
    estimate = estimate_distinct_counts(
        spark.range(300_000).selectExpr("id % 100000 AS n")
    ).first()
    assert estimate.distinct_estimate == pytest.approx(100_000, rel=0.03)


def test_quarantines_invalid_rows_unchanged_with_all_rejection_reasons(
    spark, warehouse
):
    valid_price = Decimal("99.99")
    overflow_price = Decimal("100.00")
    df = create_df(
        spark,
        "id INT, name STRING, price DECIMAL(10,2)",
        [(1, "🎶🎶🎶", valid_price), (2, "", None), (None, "four", overflow_price)],
    )
    table = warehouse.create(PRICES_SPEC)
    rejects_table = validate_and_reload(table, df)
    assert collect_sorted_rows(table.read()) == [
        (1, "🎶🎶🎶", valid_price),
        (2, "", None),
    ]
    reasons = "missing:id,out_of_range:price,too_long:name"
    assert collect_sorted_rows(rejects_table.read()) == [
        (None, "four", overflow_price, reasons)
    ]
    validated_df = with_rejection_reasons(
        df.filter("id = 2"), PRICES_SPEC, empty_is_missing=True
    )
    assert validated_df.first().reasons == "missing:name"
