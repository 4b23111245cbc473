"""The normalized order tables. All but ``lineitem`` are unique on their first column."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.functions.numbers import to_money
from starloom.sources.tables import TableSpec, read_table

LINEITEM = TableSpec(
    "lineitem",
    """
    l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE,
    l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING,
    l_linestatus STRING, l_shipdate TIMESTAMP_NTZ
    """,
)
ORDERS = TableSpec(
    "orders",
    """
    o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
    o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING
    """,
)
CUSTOMER = TableSpec(
    "customer",
    "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
)
PART = TableSpec(
    "part",
    """
    p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT,
    p_retailprice DOUBLE
    """,
)
SUPPLIER = TableSpec(
    "supplier", "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE"
)
NATION = TableSpec("nation", "n_nationkey INT, n_name STRING, n_regionkey INT")
REGION = TableSpec("region", "r_regionkey INT, r_name STRING")


@dataclass(frozen=True)
class OrderTables:
    """The order tables in ``data_dir``, with business column names and consistent join keys.

    Parts are exposed as products, and suppliers as stores.
    """

    spark: SparkSession
    data_dir: str

    @cached_property
    def lines(self) -> DataFrame:
        """One row per order line; ``amount`` is ``price`` as a decimal rounded to cents."""
        lines = self._read(
            LINEITEM,
            order_key="l_orderkey",
            line_number="l_linenumber",
            product_key="l_partkey",
            store_key="l_suppkey",
            sale_time="l_shipdate",
            quantity="l_quantity",
            price="l_extendedprice",
            discount="l_discount",
        )
        return lines.withColumn("amount", to_money(col("price")))

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order."""
        return self._read(
            ORDERS,
            order_key="o_orderkey",
            customer_key="o_custkey",
            order_time="o_orderdate",
            order_total="o_totalprice",
        )

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer."""
        return self._read(
            CUSTOMER,
            customer_key="c_custkey",
            customer_name="c_name",
            segment="c_mktsegment",
            nation_key="c_nationkey",
        )

    @cached_property
    def products(self) -> DataFrame:
        """One row per product."""
        return self._read(
            PART,
            product_key="p_partkey",
            product_name="p_name",
            brand="p_brand",
            product_type="p_type",
            size="p_size",
            retail_price="p_retailprice",
        )

    @cached_property
    def stores(self) -> DataFrame:
        """One row per store."""
        return self._read(
            SUPPLIER,
            store_key="s_suppkey",
            store_name="s_name",
            nation_key="s_nationkey",
        )

    @cached_property
    def nations(self) -> DataFrame:
        """One row per nation."""
        return self._read(
            NATION, nation_key="n_nationkey", nation="n_name", region_key="n_regionkey"
        )

    @cached_property
    def places(self) -> DataFrame:
        """One row per nation, with its region."""
        regions = self._read(REGION, region_key="r_regionkey", region="r_name")
        # Grouping proves the join key is unique, so Spark can prune the join if region is unused.
        regions = regions.groupBy("region_key").agg(F.max("region").alias("region"))
        return self.nations.join(regions, "region_key", "left").drop("region_key")

    def _read(self, spec: TableSpec, **source_columns: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, spec)
        return df.selectExpr(
            *[f"{source} AS {alias}" for alias, source in source_columns.items()]
        )
