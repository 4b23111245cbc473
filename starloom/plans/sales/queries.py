"""Sales reports and table builds over the order tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.olap import Cube
from starloom.plans.sales import flat_orders, normalized, reports, star
from starloom.plans.sales.inputs import OrderTables
from starloom.sources.warehouse import Warehouse

AS_OF = date(2020, 1, 1)

_BASE_AXES = ("day", "product.product_type", "customer.nation")
_DICE_FILTERS = {
    "day": [1, 15, 30],
    "product.product_type": ["PROMO", "STANDARD"],
    "customer.nation": ["NATION_15", "NATION_16"],
}
_MONTH_AND_REGION_SETS = {
    "total": [],
    "month": ["month"],
    "region": ["store.region"],
    "month_region": ["month", "store.region"],
}


def sales_star_build(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the sales star schema in a temporary warehouse and return its fact table."""
    fact = _build_star_warehouse(spark, data_dir, as_of).read(star.FACT_SALES.name)
    return fact.drop(*star.FACT_SALES.partition_by)


def sales_stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema once and return full slice, dice, roll-up and drill-down reports."""
    report_specs = {
        "slice": {"axes": _BASE_AXES, "keep": {"product.product_type": ["PROMO"]}},
        "dice": {"axes": _BASE_AXES, "keep": _DICE_FILTERS},
        "roll_up": {"axes": ["day", "product.product_type", "customer.region"]},
        "drill_down": {"axes": [*_BASE_AXES, "customer.segment"]},
    }
    return reports.revenue_reports(
        _build_star_warehouse(spark, data_dir), report_specs
    ).select("report", "day", "product_type", "region", "nation", "segment", "revenue")


def sales_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, with one row per distinct sale date."""
    return star.build_date_dimension(OrderTables(spark, data_dir))


def sales_dim_customer(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the customer dimension, with nation, region and validity dates."""
    return star.build_customer_dimension(OrderTables(spark, data_dir), as_of)


def sales_dim_store(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the store dimension, with nation, region and validity dates."""
    return star.build_store_dimension(OrderTables(spark, data_dir), as_of)


def sales_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, with the attributes that cubes can group by."""
    return star.build_product_dimension(OrderTables(spark, data_dir))


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and reconcile its monthly line counts and revenue with the source."""
    return star.reconcile_stored(_build_star_warehouse(spark, data_dir), data_dir)


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line count, first and last sale times, and total revenue."""
    return normalized.summarize_sales(OrderTables(spark, data_dir))


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines enriched with product, customer nation and month."""
    return normalized.line_details(OrderTables(spark, data_dir)).select(
        "order_key",
        "product_name",
        "amount",
        "customer_key",
        "nation",
        "sale_time",
        "month",
    )


def top_grossing_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` product names by revenue."""
    return normalized.top_products(OrderTables(spark, data_dir), k)


def top_grossing_nations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` customer nations by revenue."""
    return normalized.top_nations(OrderTables(spark, data_dir), k)


def top_customer_nations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` nations by customer count."""
    return normalized.top_nations_by_customer_count(OrderTables(spark, data_dir), k)


def revenue_product_nation_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and sum revenue by product name, customer nation and month."""
    axes = ["product.product_name", "customer.nation", "month"]
    return reports.revenue_cells(_build_star_warehouse(spark, data_dir), axes)


def revenue_product_nation_month_normalized(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute :func:`revenue_product_nation_month` directly from the normalized tables."""
    return normalized.product_nation_month_revenue(OrderTables(spark, data_dir))


def olap_top_cells(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` revenue cells across day of month, product type and customer nation."""
    return _build_cube(spark, data_dir, *_BASE_AXES).top(k)


def olap_slice(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Slice on promotional products and return the top ``k`` cells."""
    return (
        _build_cube(spark, data_dir, *_BASE_AXES)
        .slice("product.product_type", "PROMO")
        .top(k)
    )


def olap_dice(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Dice on three days, two product types and two nations, and return the top ``k`` cells."""
    return _build_cube(spark, data_dir, *_BASE_AXES).dice(_DICE_FILTERS).top(k)


def olap_roll_up(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Roll up from nation to region and return the top ``k`` cells."""
    cube = _build_cube(spark, data_dir, *_BASE_AXES)
    return cube.roll_up("customer.nation", to="customer.region").top(k)


def olap_drill_down(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Drill down from nation to customer segment and return the top ``k`` cells."""
    cube = _build_cube(spark, data_dir, *_BASE_AXES)
    return cube.drill_down("customer.nation", to="customer.segment").top(k)


def olap_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue overall, by month, by store region and by both, using grouping sets."""
    return _build_cube(spark, data_dir, "month", "store.region").grouping_sets(
        _MONTH_AND_REGION_SETS
    )


def olap_stacked_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`olap_grouping_sets` as a union of four null-padded reports."""
    return _build_cube(spark, data_dir, "month", "store.region").stacked_reports(
        _MONTH_AND_REGION_SETS
    )


def olap_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the full revenue cube over month, store region and product type."""
    cube = _build_cube(spark, data_dir, "month", "store.region", "product.product_type")
    return Warehouse.temporary(spark).replace(star.REVENUE_CUBE, cube.subtotals())


def denormalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalized order tables and return the line-level table."""
    warehouse = Warehouse.temporary(spark)
    flat_orders.store_flat_orders(warehouse, data_dir)
    return warehouse.read(flat_orders.ORDER_LINES)


def seller_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total value of the orders involving each seller."""
    return flat_orders.seller_totals(OrderTables(spark, data_dir))


def big_spenders(
    spark: SparkSession, data_dir: str, threshold: float = 300_000
) -> DataFrame:
    """Return the lines of orders above ``threshold``, with customer details and lifetime spend."""
    return flat_orders.large_orders(OrderTables(spark, data_dir), threshold)


def _build_star_warehouse(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    star.build_star(warehouse, data_dir, as_of)
    return warehouse


def _build_cube(spark: SparkSession, data_dir: str, *axes: str) -> Cube:
    return star.revenue_cube(
        star.derive_star(OrderTables(spark, data_dir), AS_OF), axes
    )
