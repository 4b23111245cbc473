"""Load trips and stations from CSV files into the warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, year

from starloom.operators.constraints import validate_and_reload, widen_decimal_schema
from starloom.operators.periods import with_period
from starloom.operators.quality import check_has_rows, enforce_checks, require_rows
from starloom.operators.reports import union_reports
from starloom.plans.bikes.tables import MONTHLY_TRIPS, STATIONS, TRIPS
from starloom.session import run_concurrently
from starloom.sources import paths
from starloom.sources.delimited import CSV, Dialect, read_delimited
from starloom.sources.scratch import cached
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse


def load_and_check(
    warehouse: Warehouse,
    spec: TableSpec,
    location: str,
    dialect: Dialect = CSV,
    enforcing: bool = False,
) -> DataFrame:
    """Create the table if it is missing, reload it from CSV files, and check that it is not empty.

    Rows that violate the spec's constraints are quarantined in ``<table>_rejected``. Returns a
    one-row report. If ``enforcing`` is set, an empty table fails the job instead.
    """
    table = warehouse.create(spec)
    raw_df = read_delimited(
        warehouse.spark, location, widen_decimal_schema(spec), dialect
    )
    with cached(raw_df):
        quarantine_table = validate_and_reload(table, raw_df)
    report = check_has_rows({spec.name: table.read()}).select(
        "table_name",
        col("row_count").alias("loaded_rows"),
        quarantine_table.read().agg(count("*")).scalar().alias("rejected_rows"),
        "passed",
    )
    return enforce_checks(report) if enforcing else report


def load_trips_and_stations(
    warehouse: Warehouse,
    trips: str,
    stations: str,
    dialect: Dialect = CSV,
    enforcing: bool = False,
) -> DataFrame:
    """Reload trips and stations from CSV files, quarantine invalid rows, and report on both."""
    reports = run_concurrently(
        warehouse.spark,
        lambda: load_and_check(warehouse, TRIPS, trips, dialect, enforcing),
        lambda: load_and_check(warehouse, STATIONS, stations, dialect, enforcing),
    )
    return union_reports(reports)


def reload_all_trips(warehouse: Warehouse, trips: str) -> DataFrame:
    """Overwrite the trips table with all rows from the CSV files and return its contents."""
    table = warehouse.create(TRIPS)
    table.reload(read_delimited(warehouse.spark, trips, TRIPS.schema))
    return table.read()


def backfill(
    warehouse: Warehouse,
    template: str,
    first_month: date,
    last_month: date,
    dialect: Dialect = CSV,
) -> DataFrame:
    """Backfill trips for a range of months and return a summary of every month in the table.

    ``template`` is a path template such as ``trips/{year}/{month}``; months without files are
    skipped. Each month overwrites only its own partition, so an interrupted or incorrect backfill
    can safely be rerun. The job fails if the table is empty after the load.
    """
    spark = warehouse.spark
    table = warehouse.create(MONTHLY_TRIPS)
    paths_by_month = paths.resolve_dated_paths(
        spark, template, paths.months_between(first_month, last_month)
    )
    if paths_by_month:
        input_paths = [
            path for month_paths in paths_by_month.values() for path in month_paths
        ]
        trips = read_delimited(
            spark, input_paths, TRIPS.schema, dialect, recursive=True, path_in="path"
        )
        trips_with_month = with_period(trips, paths_by_month, "file_month", "path")
        table.replace_partitions(trips_with_month, paths_by_month, grouped=True)
    require_rows({table.name: table.read()})
    return summarize_trips_by_month(table.read())


def summarize_trips_by_month(trips: DataFrame) -> DataFrame:
    """Return total, distinct and late-arriving trip counts and total duration per file month."""
    month = col("file_month")
    return trips.groupBy(year(month).alias("year"), F.month(month).alias("month")).agg(
        count("*").alias("trips"),
        count_distinct("trip_id").alias("distinct_trips"),
        count_if(col("start_time") < month).alias("late_trips"),
        F.sum("tripduration").alias("total_duration"),
    )
