"""Compare query runtimes between the baseline and the layout-optimized schema."""

import time
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.operators.reports import union_labelled_reports
from starloom.plans.benchmark.bulk_load import LAYOUTS, GEOGRAPHY_LAYOUTS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

BENCHMARK_QUERIES = {
    "one_dim": """
        SELECT sum(l_extendedprice * l_discount) AS revenue
        FROM lineitem, orders
        WHERE l_orderkey = o_orderkey
          AND o_orderdate >= '1997-01-01' AND o_orderdate < '1998-01-01'
          AND l_discount BETWEEN 0.01D AND 0.03D AND l_quantity < 24
    """,
    "two_dim": """
        SELECT year(o_orderdate) AS year, p_brand AS brand,
               sum(l_extendedprice * (1 - l_discount)) AS revenue
        FROM lineitem, part, supplier, nation, region, orders
        WHERE l_partkey = p_partkey AND l_suppkey = s_suppkey AND s_nationkey = n_nationkey
          AND n_regionkey = r_regionkey AND l_orderkey = o_orderkey
          AND p_type = 'PROMO' AND r_name = 'AMERICA' AND o_orderdate IS NOT NULL
        GROUP BY ALL
    """,
    "drill": """
        SELECT buyer.n_name AS customer_nation, seller.n_name AS supplier_nation,
               year(o_orderdate) AS year, sum(l_extendedprice * (1 - l_discount)) AS revenue
        FROM nation buyer, customer, orders, lineitem, supplier, nation seller
        WHERE buyer.n_nationkey = c_nationkey AND c_custkey = o_custkey AND o_orderkey = l_orderkey
          AND l_suppkey = s_suppkey AND s_nationkey = seller.n_nationkey
          AND o_orderdate >= '1997-12-01' AND o_orderdate < '1998-01-01'
          AND buyer.n_name IN ('NATION_15', 'NATION_16')
          AND seller.n_name IN ('NATION_15', 'NATION_16')
        GROUP BY ALL
    """,
    "colocated": """
        SELECT date(o_orderdate) AS order_date, sum(l_extendedprice * l_discount) AS revenue
        FROM lineitem, part, orders
        WHERE l_partkey = p_partkey AND l_orderkey = o_orderkey
        GROUP BY ALL
    """,
}


class LayoutComparison(NamedTuple):
    """Query results (``answers``) labelled by layout and query, plus per-query ``timings``."""

    answers: DataFrame
    timings: DataFrame


def run_query(schema: Warehouse, query: str) -> DataFrame:
    """Run a SQL query, resolving the benchmark table names against the given schema.

    Bucketed line items and parts join without a shuffle, unless a hot key would cause a straggler.
    """
    names = [spec.name for spec in LAYOUTS | GEOGRAPHY_LAYOUTS]
    existing = [
        name
        for name in names
        if schema.spark.catalog.tableExists(schema.identifier(name))
    ]
    tables = schema.read_for_joins(*existing)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in existing)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return schema.spark.sql(f"WITH {ctes} SELECT * FROM ({escaped_query})", **tables)


def compare_layouts(
    plain: Warehouse, laid_out: Warehouse, questions: Mapping[str, str] | None = None
) -> LayoutComparison:
    """Run and time each query once per loaded schema, using ``BENCHMARK_QUERIES`` by default."""
    schemas = {"plain": plain, "laid_out": laid_out}
    results = {layout: {} for layout in schemas}
    timings = []
    for name, query in (questions or BENCHMARK_QUERIES).items():
        durations = {}
        for layout, schema in schemas.items():
            result_df = run_query(schema, query)
            start_time = time.perf_counter()
            results[layout][name] = materialize(result_df)
            durations[f"{layout}_seconds"] = time.perf_counter() - start_time
        saved_percent = 100 * (
            1 - durations["laid_out_seconds"] / durations["plain_seconds"]
        )
        timings.append({"question": name, **durations, "saved_percent": saved_percent})
    results_by_layout = {
        layout: union_labelled_reports(dfs, "question")
        for layout, dfs in results.items()
    }
    timings_df = plain.spark.createDataFrame(pa.Table.from_pylist(timings))
    return LayoutComparison(
        union_labelled_reports(results_by_layout, "layout"), timings_df
    )


def time_layouts(
    plain: Warehouse,
    laid_out: Warehouse,
    questions: Mapping[str, str] | None = None,
    answers_to: str | None = None,
) -> DataFrame:
    """Report each query's runtime in seconds on both loaded schemas, and the percentage saved.

    If ``answers_to`` is set, write the query results there as Parquet. The path must not exist yet.
    """
    comparison = compare_layouts(plain, laid_out, questions)
    if answers_to:
        comparison.answers.write.parquet(answers_to)
    return comparison.timings
