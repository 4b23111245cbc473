"""The sales star schema: a fact table at order-line grain and four dimensions."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from starloom.functions.dates import date_key, date_key_parts
from starloom.functions.numbers import fits_money, to_money
from starloom.operators.olap import Cube, StarSchema
from starloom.operators.quality import enforce_checks
from starloom.operators.reports import union_reports
from starloom.plans.sales.inputs import OrderTables
from starloom.session import run_concurrently
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse

FACT_SALES = TableSpec(
    "fact_sales",
    """
    order_key BIGINT, line_number INT, date_key INT, customer_key BIGINT, product_key BIGINT,
    store_key BIGINT, sales_amount DECIMAL(18,2), year INT
    """,
    partition_by=("year",),
    sort_by=("date_key",),
)
DIMENSIONS = {
    "date": TableSpec(
        "dim_date",
        """
        date_key INT, sale_date DATE, year INT, quarter INT, month INT, day INT, week INT,
        is_weekend BOOLEAN
        """,
    ),
    "customer": TableSpec(
        "dim_customer",
        """
        customer_key BIGINT, name STRING, segment STRING, nation STRING, region STRING,
        start_date DATE, end_date DATE
        """,
    ),
    "product": TableSpec(
        "dim_product",
        """
        product_key BIGINT, product_name STRING, brand STRING, product_type STRING, size INT,
        retail_price DECIMAL(18,2)
        """,
    ),
    "store": TableSpec(
        "dim_store",
        """
        store_key BIGINT, name STRING, nation STRING, region STRING, start_date DATE, end_date DATE
        """,
    ),
}
REVENUE_CUBE = "revenue_cube"


def build_date_dimension(tables: OrderTables) -> DataFrame:
    """Build the date dimension, with one row per distinct sale date."""
    sale_date = col("sale_date")
    return (
        tables.lines.filter(col("sale_time").isNotNull())
        .select(col("sale_time").cast("date").alias("sale_date"))
        .distinct()
        .select(
            date_key(sale_date).alias("date_key"),
            sale_date,
            year(sale_date).alias("year"),
            quarter(sale_date).alias("quarter"),
            month(sale_date).alias("month"),
            dayofmonth(sale_date).alias("day"),
            weekofyear(sale_date).alias("week"),
            (weekday(sale_date) >= 5).alias("is_weekend"),
        )
    )


def build_customer_dimension(tables: OrderTables, as_of: date) -> DataFrame:
    """Build the customer dimension with nation and region, dropping customers with no nation."""
    customers = tables.customers.withColumnRenamed("customer_name", "name")
    return _with_geography_and_validity(customers, tables, as_of)


def build_store_dimension(tables: OrderTables, as_of: date) -> DataFrame:
    """Build the store dimension with nation and region, dropping stores with no nation."""
    return _with_geography_and_validity(
        tables.stores.withColumnRenamed("store_name", "name"), tables, as_of
    )


def build_product_dimension(tables: OrderTables) -> DataFrame:
    """Build the product dimension, with the retail price as a decimal rounded to cents."""
    return tables.products.withColumn("retail_price", to_money(col("retail_price")))


def build_sales_fact(tables: OrderTables) -> DataFrame:
    """Build the fact table from order lines with a valid amount and a sale date.

    Lines without a matching order, customer, product or store are dropped.
    """
    return (
        _prepare_fact_lines(tables)
        .join(_filter_orders_with_customer(tables), "order_key")
        .join(tables.products, "product_key", "left_semi")
        .join(tables.stores, "store_key", "left_semi")
    )


def derive_star(tables: OrderTables, as_of: date) -> StarSchema:
    """Derive an unmaterialized star schema from the normalized tables, for one-off queries.

    Customers are joined to orders before the join with the much larger lines table.
    """
    dimensions = _build_dimensions(tables, as_of)
    dimensions["customer"] = tables.orders.join(dimensions["customer"], "customer_key")
    orders = _filter_orders_with_customer(tables)
    parents = {"customer": orders, "product": tables.products, "store": tables.stores}
    return StarSchema(
        _prepare_fact_lines(tables), dimensions, parents, keys={"customer": "order_key"}
    )


def build_star(warehouse: Warehouse, source: str, as_of: date) -> None:
    """Build and load the fact and dimension tables from the order tables in ``source``."""
    tables = OrderTables(warehouse.spark, source)
    dfs_by_spec = {FACT_SALES: build_sales_fact(tables)}
    dfs_by_spec |= {
        DIMENSIONS[name]: df for name, df in _build_dimensions(tables, as_of).items()
    }
    reload_tasks = [
        partial(warehouse.create(spec).reload, df) for spec, df in dfs_by_spec.items()
    ]
    run_concurrently(warehouse.spark, *reload_tasks)


def read_star(warehouse: Warehouse) -> StarSchema:
    """Read the star schema written by :func:`build_star`."""
    dimensions = {name: warehouse.read(spec.name) for name, spec in DIMENSIONS.items()}
    return StarSchema(_with_date_parts(warehouse.read(FACT_SALES.name)), dimensions)


def revenue_cube(star: StarSchema, axes: Sequence[str]) -> Cube:
    """The star's revenue along axes such as ``month``, ``date.quarter`` or ``store.region``."""
    return Cube(star, axes, measure="sales_amount", total="revenue")


def store_revenue_cube(warehouse: Warehouse, axes: Sequence[str]) -> None:
    """Materialize the revenue cube with all subtotals, so reports can avoid a fact table scan."""
    warehouse.replace(
        REVENUE_CUBE, revenue_cube(read_star(warehouse), axes).subtotals()
    )


def reconcile(tables: OrderTables, star: StarSchema) -> DataFrame:
    """Compare monthly line counts and revenue between the source and the star schema."""
    ts = col("sale_time")
    source_agg = tables.lines.groupBy(
        year(ts).alias("year"), month(ts).alias("month")
    ).agg(count("*").alias("source_lines"), F.sum("amount").alias("source_revenue"))
    star_agg = (
        star.joined()
        .groupBy("year", "month")
        .agg(
            count("*").alias("star_lines"), F.sum("sales_amount").alias("star_revenue")
        )
    )
    metric_cols = ["source_lines", "source_revenue", "star_lines", "star_revenue"]
    line_count_matches = col("source_lines") == col("star_lines")
    revenue_matches = col("source_revenue") == col("star_revenue")
    return (
        union_reports([source_agg, star_agg])
        .groupBy("year", "month")
        .agg(*[coalesce(F.max(name), lit(0)).alias(name) for name in metric_cols])
        .withColumn("passed", line_count_matches & revenue_matches)
    )


def reconcile_stored(
    warehouse: Warehouse, source: str, enforcing: bool = False
) -> DataFrame:
    """Reconcile the stored star schema with the order tables in ``source``, by month."""
    report = reconcile(OrderTables(warehouse.spark, source), read_star(warehouse))
    return enforce_checks(report) if enforcing else report


def _build_dimensions(tables: OrderTables, as_of: date) -> dict[str, DataFrame]:
    return {
        "date": build_date_dimension(tables),
        "customer": build_customer_dimension(tables, as_of),
        "product": build_product_dimension(tables),
        "store": build_store_dimension(tables, as_of),
    }


def _prepare_fact_lines(tables: OrderTables) -> DataFrame:
    lines = tables.lines.filter(
        fits_money(col("price")) & col("sale_time").isNotNull()
    ).select(
        "order_key",
        "line_number",
        date_key(col("sale_time")).alias("date_key"),
        "product_key",
        "store_key",
        col("amount").alias("sales_amount"),
    )
    return _with_date_parts(lines)


def _filter_orders_with_customer(tables: OrderTables) -> DataFrame:
    return tables.orders.join(tables.customers, "customer_key", "left_semi")


def _with_geography_and_validity(
    df: DataFrame, tables: OrderTables, as_of: date
) -> DataFrame:
    """Add nation, region and validity dates. No history is kept, so both dates are ``as_of``."""
    with_geography = df.join(tables.places, "nation_key").drop("nation_key")
    return with_geography.withColumns(
        {"start_date": lit(as_of), "end_date": lit(as_of)}
    )


def _with_date_parts(fact: DataFrame) -> DataFrame:
    """Derive year, month and day from ``date_key``, so cubes on these axes need no date join."""
    parts = date_key_parts(col("date_key"))
    return fact.withColumns(
        {name: parts[name] for name in parts if name not in fact.columns}
    )
