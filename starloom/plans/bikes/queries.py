"""Bike-share reports over the Parquet tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.operators.constraints import validate_and_reload
from starloom.operators.reports import union_reports
from starloom.plans.bikes import summaries
from starloom.plans.bikes.tables import BIKE_STATIONS, BIKE_TRIPS
from starloom.sources.tables import read_table
from starloom.sources.warehouse import Warehouse


def bike_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trips, quarantine the rest, and return each trip's status and failure reasons."""
    table = Warehouse.temporary(spark).create(BIKE_TRIPS)
    quarantine_table = validate_and_reload(
        table, read_table(spark, data_dir, BIKE_TRIPS), empty_is_missing=True
    )
    all_trips = union_reports(
        [table.read().withColumn("reasons", lit("")), quarantine_table.read()]
    )
    return all_trips.select(
        "trip_id", (col("reasons") == "").alias("accepted"), "reasons"
    )


def bike_rider_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write older and younger riders' trips and return them with the cohort's min/max birthyear."""
    trips = read_table(spark, data_dir, BIKE_TRIPS)
    cohorts = summaries.write_rider_cohorts(Warehouse.temporary(spark), trips)
    return cohorts.select(
        "cohort", "trip_id", "start_time", "birthyear", "extreme_birthyear"
    )


def bike_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return lifetime ride counts per bike and station counts per city."""
    trips = read_table(spark, data_dir, BIKE_TRIPS)
    stations = read_table(spark, data_dir, BIKE_STATIONS)
    return summaries.write_fleet_counts(Warehouse.temporary(spark), trips, stations)


def bike_trip_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its origin station (inner join) and destination station (left join)."""
    trips = read_table(spark, data_dir, BIKE_TRIPS)
    return summaries.join_stations(trips, read_table(spark, data_dir, BIKE_STATIONS))
