import shutil
from datetime import date
from decimal import Decimal
from urllib.parse import urlparse

import pytest

from starloom.operators.quality import DataQualityError
from starloom.plans.sales import (
    expected_sql,
    flat_orders,
    normalized,
    queries,
    reports,
    star,
)
from starloom.plans.sales.inputs import LINEITEM
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    collect_sorted_rows,
    get_sample_data_dir,
    write_file,
)


def test_rebuilt_star_schema_and_cube_match_expected_sql(warehouse, awkward_dir):
    for as_of in (date(2019, 1, 1), date(2020, 1, 1)):
        star.build_star(warehouse, awkward_dir, as_of)
    star.store_revenue_cube(
        warehouse, ["date.month", "store.region", "product.product_type"]
    )
    for table_name, sql in {
        "dim_date": expected_sql.SALES_DIM_DATE,
        "dim_customer": expected_sql.SALES_DIM_CUSTOMER,
        "dim_product": expected_sql.SALES_DIM_PRODUCT,
        "dim_store": expected_sql.SALES_DIM_STORE,
        "revenue_cube": expected_sql.OLAP_CUBE,
    }.items():
        assert_matches_sql(warehouse.read(table_name), sql, awkward_dir)
    reconciliation_df = star.reconcile_stored(warehouse, awkward_dir)
    assert_matches_sql(reconciliation_df, expected_sql.STAR_RECONCILIATION, awkward_dir)
    year_slice = star.revenue_cube(star.read_star(warehouse), ["month"]).slice(
        "year", 1997
    )
    input_files = "".join(year_slice.cells().inputFiles())
    assert "year=1997" in input_files and "year=1996" not in input_files


def test_reports_read_only_star_schema_and_reconciliation_detects_missing_partition(
    warehouse,
):
    source_dir = get_sample_data_dir("sf0.001")
    star.build_star(warehouse, source_dir, date(2020, 1, 1))
    dimensions = ["day", "product.product_type", "customer.nation"]
    product_types = ["PROMO"]
    top_cells_df = reports.revenue_cells(
        warehouse, dimensions, {"product.product_type": product_types}, top=5
    )
    assert_matches_sql(top_cells_df, expected_sql.OLAP_SLICE, source_dir)
    grouping_sets = {"total": [], "month": ["month"], "region": ["store.region"]}
    totals_df = reports.revenue_totals(
        warehouse, grouping_sets | {"month_region": ["month", "store.region"]}
    )
    assert_matches_sql(totals_df, expected_sql.OLAP_GROUPING_SETS, source_dir)
    for report_df in (top_cells_df, totals_df):
        assert all("/warehouse/" in file for file in report_df.inputFiles())
        assert "l_orderkey" not in get_final_plan(report_df)

    star.reconcile_stored(warehouse, source_dir, enforcing=True)
    shutil.rmtree(f"{urlparse(warehouse.location).path}/fact_sales/year=1997")
    with pytest.raises(DataQualityError, match="year=1997"):
        star.reconcile_stored(warehouse, source_dir, enforcing=True)


def test_order_totals_do_not_double_count_amounts(warehouse, awkward_dir):
    flat_orders.store_flat_orders(warehouse, awkward_dir)
    totals_df = warehouse.read("order_totals").selectExpr(
        "count(*) AS n", "sum(amount_spent) AS sum"
    )
    sql = "SELECT count(*) AS n, sum(o_totalprice) AS sum FROM orders"
    assert_matches_sql(totals_df, sql, awkward_dir)


def test_monthly_revenue_aggregates_across_years_and_keeps_null_dates(spark, tmp_path):
    template = "1;1;1;1;1;{};0;0;R;O;{}"
    source_path = write_file(
        tmp_path / "lines.csv",
        ";".join(LINEITEM.column_names),
        template.format("1.005", "1997-04-06T02:30:00"),
        template.format("2", "1998-04-30 23:59:59.5"),
        template.format("4", ""),
        template.format("", "1998-05-01"),
    )
    assert collect_sorted_rows(
        normalized.monthly_revenue_from_files(spark, source_path)
    ) == [
        (4, Decimal("3.01")),
        (5, None),
        (None, Decimal("4.00")),
    ]


def test_olap_slice_pushes_down_filters_and_prunes_columns(spark, awkward_dir):
    plan = get_final_plan(queries.olap_slice(spark, awkward_dir))
    assert "EqualTo(p_type,PROMO)" in plan
    assert (
        "l_quantity" not in plan and "c_name" not in plan and "r_regionkey" not in plan
    )
