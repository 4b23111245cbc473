"""Bulk load the order tables from gzip files into a baseline and a layout-optimized schema."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, format_string, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from starloom.plans.sales.inputs import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    REGION,
    SUPPLIER,
)
from starloom.session import run_concurrently
from starloom.sources import paths
from starloom.sources.delimited import Dialect, read_delimited
from starloom.sources.gzip_parts import gzip_parts
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse

GZIP_DIALECT = Dialect(delimiter="|", header=False, compression="gzip")

# Maps each baseline table spec to its optimized layout. Line items and parts are bucketed by
# their join key to avoid a shuffle.
LAYOUTS = {
    LINEITEM: replace(LINEITEM, bucket_by="l_partkey", sort_by=("l_shipdate",)),
    PART: replace(PART, bucket_by="p_partkey", sort_by=("p_partkey",)),
    ORDERS: replace(ORDERS, sort_by=("o_orderkey",)),
    CUSTOMER: replace(CUSTOMER, sort_by=("c_custkey",)),
    SUPPLIER: replace(SUPPLIER, sort_by=("s_suppkey",)),
}
GEOGRAPHY_LAYOUTS = {
    NATION: replace(NATION, sort_by=("n_nationkey",)),
    REGION: replace(REGION, sort_by=("r_regionkey",)),
}
SINGLE_FILE_LINEITEM = replace(LINEITEM, name="lineitem_single_file")


def load_schemas(
    plain: Warehouse,
    laid_out: Warehouse,
    source: str,
    single_file: str | None = None,
    with_places: bool = False,
) -> None:
    """Recreate the five benchmark tables in both schemas and load them from gzip files.

    Each table is loaded from every file or directory under ``source`` prefixed with its name.
    Input is parsed only once: ``laid_out`` is populated from ``plain``. ``single_file`` is the
    path of one large order line file to load into a separate table. ``with_places`` also loads
    the nation and region tables, which the benchmark queries require.
    """
    layouts = LAYOUTS | GEOGRAPHY_LAYOUTS if with_places else LAYOUTS

    def load_table(spec: TableSpec) -> None:
        files = paths.glob_paths(plain.spark, paths.join(source, f"{spec.name}*"))
        if not files:
            raise FileNotFoundError(f"No input for {spec.name} under {source}")
        table = plain.recreate(spec)
        table.append(read_delimited(plain.spark, files, spec.schema, GZIP_DIALECT))
        laid_out.recreate(layouts[spec]).append(table.read())

    load_jobs = [partial(load_table, spec) for spec in layouts]
    if single_file:
        load_jobs.insert(0, partial(load_single_file, plain, single_file))
    run_concurrently(plain.spark, *load_jobs)


def load_single_file(warehouse: Warehouse, location: str) -> None:
    """Load order lines from a single gzip file.

    A large file is split into parts that are parsed, cast, validated and written in parallel.
    Otherwise, one task reads all columns as strings and the rows are rebalanced before casting.
    Decompression is sequential in both cases, so loading from multiple files is faster.
    """
    spark = warehouse.spark
    raw_schema = StructType(
        [StructField(name, StringType()) for name in LINEITEM.column_names]
    )
    with gzip_parts(spark, location, GZIP_DIALECT) as parts:
        raw_df = read_delimited(spark, parts or location, raw_schema, GZIP_DIALECT)
        if not parts:
            raw_df = raw_df.hint("rebalance")
        typed_df = raw_df.select(*map(_cast_field, LINEITEM.schema))
        warehouse.recreate(SINGLE_FILE_LINEITEM).append(typed_df)


def _cast_field(field: StructField) -> Column:
    raw_col = col(field.name)
    cast_error = raise_error(format_string(f"Malformed {field.name}: '%s'", raw_col))
    typed_col = coalesce(raw_col.try_cast(field.dataType), cast_error)
    return when(raw_col.isNotNull(), typed_col).alias(field.name)
