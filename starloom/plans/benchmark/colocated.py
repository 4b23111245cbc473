"""Bucket order lines and products by product key so they can be joined without a shuffle.

A bucketed join reads each bucket in one task, so a hot key (a best seller) would cause a straggler.
Order lines with hot keys are stored in a separate partition, which is scanned in size-based splits
and handled with a broadcast join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from starloom.operators.skew import find_hot_keys
from starloom.plans.sales.inputs import OrderTables
from starloom.session import run_concurrently
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse

DATED_LINES = TableSpec(
    "dated_lines",
    "product_key BIGINT, order_date DATE, price DOUBLE, discount DOUBLE, best_seller BOOLEAN",
    partition_by=("best_seller",),
    bucket_by="product_key",
    sort_by=("order_date",),
)
PRODUCTS = TableSpec(
    "products",
    """
    product_key BIGINT, product_name STRING, brand STRING, product_type STRING, best_seller BOOLEAN
    """,
    key=("product_key",),
    partition_by=("best_seller",),
    bucket_by="product_key",
    sort_by=("product_key",),
)


def write_colocated_tables(warehouse: Warehouse, tables: OrderTables) -> None:
    """Write the products and their order lines, with order dates, bucketed by product key."""
    lines = tables.lines.filter(col("product_key").isNotNull())
    hot_keys = find_hot_keys(lines, ["product_key"], warehouse.buckets).withColumn(
        "best_seller", lit(True)
    )

    def flag_and_write(spec: TableSpec, df: DataFrame) -> None:
        flagged_df = df.join(broadcast(hot_keys), "product_key", "left").fillna(
            {"best_seller": False}
        )
        warehouse.recreate(spec).append(flagged_df)

    dated_lines = lines.join(tables.orders, "order_key").withColumn(
        "order_date", col("order_time").cast("date")
    )
    run_concurrently(
        warehouse.spark,
        lambda: flag_and_write(DATED_LINES, dated_lines),
        lambda: flag_and_write(PRODUCTS, tables.products),
    )


def join_lines_to_products(warehouse: Warehouse) -> DataFrame:
    """Join the stored order lines to their products without shuffling either side."""
    lines = warehouse.table(DATED_LINES)
    products = warehouse.read(PRODUCTS.name)

    def select_partition(df: DataFrame, best_seller: bool) -> DataFrame:
        return df.filter(col("best_seller") == best_seller).drop("best_seller")

    non_skewed_df = select_partition(lines.read(), False).join(
        select_partition(products, False), "product_key"
    )
    # Safe to broadcast: there are fewer hot keys than buckets.
    hot_products = broadcast(select_partition(products, True))
    skewed_df = select_partition(lines.read_unbucketed(), True).join(
        hot_products, "product_key"
    )
    return non_skewed_df.unionByName(skewed_df)
