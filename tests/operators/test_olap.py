import pytest

from starloom.operators.olap import Cube, StarSchema
from tests.support import create_df, collect_sorted_rows

GROUPING_SETS = {"all": [], "town": ["shop.town"], "both": ["month", "shop.town"]}


@pytest.fixture
def cube(spark):
    sales = [(1, 1, 10), (1, 2, 20), (2, 2, 40), (2, 9, 80)]
    shops = [(1, "Aach", "North"), (2, None, "North")]
    star = StarSchema(
        create_df(spark, "month INT, shop_key INT, amount BIGINT", sales),
        {"shop": create_df(spark, "shop_key INT, town STRING, region STRING", shops)},
    )
    return Cube(star, ["month", "shop.town"], measure="amount", total="revenue")


def test_joins_only_referenced_dimensions(cube):
    monthly_cube = Cube(cube.star, ["month"], "amount", "revenue")
    assert collect_sorted_rows(monthly_cube.cells()) == [(1, 30), (2, 120)]
    assert collect_sorted_rows(monthly_cube.slice("shop.region", "North").cells()) == [
        (1, 30),
        (2, 40),
    ]


def test_roll_up_and_drill_down(cube):
    region_cube = cube.roll_up("shop.town", to="shop.region")
    assert collect_sorted_rows(region_cube.top(1)) == [(1, 2, "North", 40)]
    town_cube = region_cube.drill_down("shop.region", to="shop.town").dice(
        {"month": [1]}
    )
    assert collect_sorted_rows(town_cube.cells()) == [
        (1, "North", "Aach", 10),
        (1, "North", None, 20),
    ]


def test_prefixes_ambiguous_axis_columns_with_dimension_name(cube):
    shops_df = cube.star.dimensions["shop"]
    star = StarSchema(
        cube.star.fact.selectExpr("*", "1 AS depot_key"),
        {
            "shop": shops_df,
            "depot": shops_df.withColumnRenamed("shop_key", "depot_key"),
        },
    )
    routes_df = Cube(star, ["depot.town", "shop.town"], "amount", "revenue").top(1)
    assert routes_df.columns == ["position", "depot_town", "shop_town", "revenue"]
    assert collect_sorted_rows(routes_df) == [(1, "Aach", None, 60)]


def test_distinguishes_subtotals_from_null_dimension_values(cube):
    january_df = cube.subtotals().filter("month = 1 AND town IS NULL")
    assert collect_sorted_rows(january_df) == [(0, 1, None, 20), (1, 1, None, 30)]


def test_grouping_sets_match_stacked_reports(cube):
    report_df = cube.grouping_sets(GROUPING_SETS)
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        cube.stacked_reports(GROUPING_SETS)
    )
    assert collect_sorted_rows(report_df.groupBy("grouping_set").sum("revenue")) == [
        (name, 70) for name in sorted(GROUPING_SETS)
    ]


def test_empty_slice_returns_no_totals(cube):
    empty_cube = cube.slice("month", 12)
    for report_df in (
        empty_cube.subtotals(),
        empty_cube.grouping_sets(GROUPING_SETS),
        empty_cube.stacked_reports(GROUPING_SETS),
    ):
        assert collect_sorted_rows(report_df) == []
