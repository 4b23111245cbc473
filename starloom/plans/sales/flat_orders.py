"""Denormalized order tables that can be queried without joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from starloom.operators.skew import pad_unmatched_parents, repartition_for_skew_join
from starloom.plans.sales.inputs import OrderTables
from starloom.sources.warehouse import Warehouse

ORDER_TOTALS = "order_totals"
ORDER_LINES = "order_lines"


def store_flat_orders(warehouse: Warehouse, source: str) -> None:
    """Denormalize the tables in ``source`` into order-level and line-level warehouse tables.

    ``order_lines`` repeats an order's amount on each of its lines, so sum ``order_totals`` instead.
    """
    tables = OrderTables(warehouse.spark, source)
    totals = tables.orders.join(tables.customers, "customer_key", "left").select(
        "order_key",
        "customer_name",
        year("order_time").alias("year"),
        col("order_total").alias("amount_spent"),
    )
    lines = (
        _pad_missing_order_lines(tables, tables.orders)
        .join(tables.products, "product_key", "left")
        .join(tables.stores, "store_key", "left")
        .join(warehouse.replace(ORDER_TOTALS, totals), "order_key")
    )
    warehouse.replace(
        ORDER_LINES,
        lines.select(
            "order_key",
            "customer_name",
            "year",
            "line_number",
            "product_name",
            col("store_name").alias("seller_name"),
            "amount_spent",
        ),
    )


def seller_totals(tables: OrderTables) -> DataFrame:
    """Return the order count and total order value per store, counting each order once."""
    store_orders = tables.lines.select("store_key", "order_key").distinct()
    totals = (
        store_orders.join(tables.orders, "order_key")
        .groupBy("store_key")
        .agg(count("*").alias("orders"), F.sum("order_total").alias("amount_spent"))
    )
    seller_names = tables.stores.select(
        "store_key", col("store_name").alias("seller_name")
    )
    return seller_names.join(totals, "store_key")


def large_orders(tables: OrderTables, threshold: float) -> DataFrame:
    """Return the lines of orders above ``threshold``, with customer details and lifetime spend."""
    high_value_orders = tables.orders.filter(col("order_total") > threshold)
    lifetime_spend = tables.orders.groupBy("customer_key").agg(
        F.sum("order_total").alias("customer_spent")
    )
    customer_details = lifetime_spend.join(
        tables.customers.join(tables.nations, "nation_key", "left"),
        "customer_key",
        "left",
    )
    return (
        high_value_orders.join(
            repartition_for_skew_join(customer_details), "customer_key", "left"
        )
        .join(_pad_missing_order_lines(tables, high_value_orders), "order_key")
        .join(tables.products, "product_key", "left")
        .select(
            "order_key",
            "customer_key",
            "customer_name",
            "segment",
            "nation",
            "product_name",
            col("order_total").alias("spent"),
            "customer_spent",
        )
    )


def _pad_missing_order_lines(tables: OrderTables, orders: DataFrame) -> DataFrame:
    return pad_unmatched_parents(tables.lines, orders, "order_key")
