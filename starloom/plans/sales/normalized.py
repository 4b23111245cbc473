"""Revenue queries that run directly on the normalized tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month

from starloom.functions.numbers import to_money
from starloom.operators.ranking import descending_sort_order, top_k_by_frequency, top_k
from starloom.plans.sales.inputs import LINEITEM, OrderTables
from starloom.sources.delimited import Dialect, read_delimited


def summarize_sales(tables: OrderTables) -> DataFrame:
    """Return the order line count, first and last sale times, and total revenue."""
    return tables.lines.agg(
        count("*").alias("line_count"),
        F.min("sale_time").alias("first_time"),
        F.max("sale_time").alias("last_time"),
        F.sum("amount").alias("revenue"),
    )


def line_details(tables: OrderTables) -> DataFrame:
    """Enrich order lines with product, customer nation and month, dropping unmatched lines."""
    return (
        tables.lines.join(_orders_with_nation(tables), "order_key")
        .join(tables.products, "product_key")
        .withColumn("month", month("sale_time"))
    )


def top_products(tables: OrderTables, k: int) -> DataFrame:
    """Return the top ``k`` product names by revenue, combining products that share a name."""
    product_revenue = tables.lines.groupBy("product_key").agg(
        F.sum("amount").alias("amount")
    )
    return _top_grossing(
        product_revenue.join(tables.products, "product_key"), "product_name", k
    )


def top_nations(tables: OrderTables, k: int) -> DataFrame:
    """Return the top ``k`` customer nations by revenue."""
    return _top_grossing(
        tables.lines.join(_orders_with_nation(tables), "order_key"), "nation", k
    )


def top_nations_by_customer_count(tables: OrderTables, k: int) -> DataFrame:
    """Return the top ``k`` nations by customer count."""
    customers_with_nation = tables.customers.join(tables.nations, "nation_key")
    return top_k_by_frequency(customers_with_nation, "nation", "customers", k)


def product_nation_month_revenue(tables: OrderTables) -> DataFrame:
    """Sum revenue by product name, customer nation and month, matching the star schema result."""
    sales = line_details(tables).join(tables.stores, "store_key", "left_semi")
    return _aggregate_revenue(
        sales.filter(col("sale_time").isNotNull()), "product_name", "nation", "month"
    )


def monthly_revenue_from_files(
    spark: SparkSession, source: str, dialect: Dialect = Dialect(";")
) -> DataFrame:
    """Sum the revenue in order-line CSV files by calendar month, across all years."""
    lines = read_delimited(spark, source, LINEITEM.schema, dialect)
    return lines.groupBy(month("l_shipdate").alias("month")).agg(
        F.sum(to_money(col("l_extendedprice"))).alias("revenue")
    )


def _orders_with_nation(tables: OrderTables) -> DataFrame:
    """Join customer nations to orders first, so the much larger lines table is shuffled once."""
    return tables.orders.join(
        tables.customers.join(tables.nations, "nation_key"), "customer_key"
    )


def _aggregate_revenue(lines: DataFrame, *group_cols: str) -> DataFrame:
    totals = lines.groupBy(*group_cols).agg(
        F.sum("amount").cast("decimal(28,2)").alias("revenue")
    )
    return totals.filter(col("revenue").isNotNull())


def _top_grossing(lines: DataFrame, column: str, k: int) -> DataFrame:
    return top_k(
        _aggregate_revenue(lines, column), descending_sort_order("revenue", column), k
    )
