"""The four benchmark queries over the order tables in a directory.

Each query filters its dimensions before joining them to the order lines, most selective first.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc_nulls_last, lit

from starloom.plans.benchmark import colocated
from starloom.plans.sales.inputs import OrderTables
from starloom.sources.warehouse import Warehouse


def ssb_one_dim(spark: SparkSession, data_dir: str, year: int = 1997) -> DataFrame:
    """Sum the discount amount on low-quantity, low-discount lines ordered in the given year."""
    tables = OrderTables(spark, data_dir)
    orders = _filter_by_order_date(tables, date(year, 1, 1), months=12)
    return (
        tables.lines.filter(
            col("discount").between(0.01, 0.03) & (col("quantity") < 24)
        )
        .join(orders, "order_key")
        .agg(_total_discount())
    )


def ssb_two_dim(
    spark: SparkSession,
    data_dir: str,
    product_type: str = "PROMO",
    region: str = "AMERICA",
) -> DataFrame:
    """Sum revenue by order year and brand for one product type and one supplier region."""
    tables = OrderTables(spark, data_dir)
    products = tables.products.filter(col("product_type") == product_type)
    stores = tables.stores.join(
        tables.places.filter(col("region") == region), "nation_key"
    )
    return (
        tables.lines.join(products, "product_key")
        .join(stores, "store_key")
        .join(tables.orders.filter(col("order_time").isNotNull()), "order_key")
        .groupBy(F.year("order_time").alias("year"), "brand")
        .agg(_net_revenue())
    )


def ssb_drill(
    spark: SparkSession,
    data_dir: str,
    nations: Sequence[str] = ("NATION_15", "NATION_16"),
    month: date = date(1997, 12, 1),
) -> DataFrame:
    """Sum revenue by customer nation and supplier nation for the given nations and month."""
    tables = OrderTables(spark, data_dir)
    selected_nations = tables.nations.filter(col("nation").isin(list(nations)))

    def join_nations(df: DataFrame, key: str, alias: str) -> DataFrame:
        return df.join(selected_nations, "nation_key").select(
            key, col("nation").alias(alias)
        )

    orders = _filter_by_order_date(tables, month, months=1).join(
        join_nations(tables.customers, "customer_key", "customer_nation"),
        "customer_key",
    )
    return (
        tables.lines.join(orders, "order_key")
        .join(join_nations(tables.stores, "store_key", "supplier_nation"), "store_key")
        .groupBy(
            "customer_nation", "supplier_nation", F.year("order_time").alias("year")
        )
        .agg(_net_revenue())
        .orderBy("year", desc_nulls_last("revenue"))
    )


def ssb_colocated(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Sum the discount amount per order date using a bucketed join of order lines and products.

    The join runs one task per bucket. ``buckets`` defaults to the number of shuffle partitions.
    """
    warehouse = Warehouse.temporary(spark, buckets)
    colocated.write_colocated_tables(warehouse, OrderTables(spark, data_dir))
    return (
        colocated.join_lines_to_products(warehouse)
        .groupBy("order_date")
        .agg(_total_discount())
    )


def _filter_by_order_date(
    tables: OrderTables, start_date: date, months: int
) -> DataFrame:
    """Filter orders by date range, which allows predicate pushdown, unlike a ``year()`` filter."""
    start = lit(start_date).cast("timestamp_ntz")
    end = add_months(lit(start_date), months).cast("timestamp_ntz")
    return tables.orders.filter(
        (col("order_time") >= start) & (col("order_time") < end)
    )


def _total_discount() -> Column:
    return F.sum(col("price") * col("discount")).alias("revenue")


def _net_revenue() -> Column:
    return F.sum(col("price") * (1 - col("discount"))).alias("revenue")
