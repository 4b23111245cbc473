"""Summary tables derived from the trips. Each job overwrites its previous output."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.functions.text import null_if_missing
from starloom.operators.lookups import join_role_playing_dimension
from starloom.operators.quality import require_rows
from starloom.operators.reports import group_facts, union_labelled_reports
from starloom.plans.bikes.loads import reload_all_trips
from starloom.plans.bikes.tables import STATIONS, TRIPS
from starloom.session import run_concurrently
from starloom.sources.warehouse import Warehouse

STATION_TRAFFIC = "station_traffic"
TRIP_FACTS = "trip_facts"

# Inclusive upper bound of the older cohort and exclusive lower bound of the younger cohort.
# A birth year of 0 means unknown.
_OLDER_MAX_BIRTH_YEAR = 1945
_YOUNGER_BIRTH_YEAR_CUTOFF = 2000


def station_traffic(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals for each station that has both.

    A station's totals are repeated for every name it has had.
    """
    counts_by_name = trips.groupBy(
        col("from_station_id").alias("station_id"),
        null_if_missing(col("from_station_name")).alias("station_name"),
    ).count()
    departures = counts_by_name.groupBy("station_id").agg(
        F.sum("count").alias("num_departures")
    )
    arrivals = trips.groupBy(col("to_station_id").alias("station_id")).agg(
        count("*").alias("num_arrivals")
    )
    return counts_by_name.drop("count").join(
        departures.join(arrivals, "station_id"), "station_id"
    )


def rebuild_station_traffic(warehouse: Warehouse, trips: str) -> None:
    """Reload the trips from CSV files and rebuild the departure and arrival counts per station."""
    warehouse.replace(
        STATION_TRAFFIC, station_traffic(reload_all_trips(warehouse, trips))
    )


def store_group_facts(
    warehouse: Warehouse, source: str, target: str, group: str, measure: str
) -> None:
    """Write the max, min and mean of a measure for each group in ``source`` to ``target``."""
    warehouse.replace(target, group_facts(warehouse.read(source), group, measure))


def rebuild_trip_facts(warehouse: Warehouse, trips: str) -> None:
    """Reload the trips from CSV files, fail if empty, and write duration statistics per bike."""
    require_rows({TRIPS.name: reload_all_trips(warehouse, trips)})
    store_group_facts(warehouse, TRIPS.name, TRIP_FACTS, "bikeid", "tripduration")


def write_rider_cohorts(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Write the trips of the older and younger rider cohorts to separate tables.

    Returns their union with a ``cohort`` label and ``extreme_birthyear``, which is the minimum
    birth year for the older cohort and the maximum for the younger cohort.
    """
    birth_year = col("birthyear")
    older, younger = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            "older_riders", trips.filter(birth_year.between(1, _OLDER_MAX_BIRTH_YEAR))
        ),
        lambda: warehouse.replace(
            "younger_riders", trips.filter(birth_year > _YOUNGER_BIRTH_YEAR_CUTOFF)
        ),
    )
    cohorts = {
        "older": older.withColumn(
            "extreme_birthyear", older.agg(F.min(birth_year)).scalar()
        ),
        "younger": younger.withColumn(
            "extreme_birthyear", younger.agg(F.max(birth_year)).scalar()
        ),
    }
    return union_labelled_reports(cohorts, "cohort")


def write_fleet_counts(
    warehouse: Warehouse, trips: DataFrame, stations: DataFrame
) -> DataFrame:
    """Write ride counts per bike and station counts per city, and return their union.

    Only non-null bike IDs and cities are counted, so a null group has a total of 0.
    """
    counts = {
        "lifetime_rides": trips.groupBy("bikeid").agg(count("bikeid").alias("total")),
        "city_station_counts": stations.groupBy("city").agg(
            count("city").alias("total")
        ),
    }
    written_dfs = run_concurrently(
        warehouse.spark,
        *[partial(warehouse.replace, name, df) for name, df in counts.items()]
    )
    combined_df = union_labelled_reports(dict(zip(counts, written_dfs)), "table_name")
    return combined_df.select("table_name", "bikeid", "city", "total")


def rebuild_rider_and_fleet_tables(warehouse: Warehouse) -> None:
    """Rebuild the rider cohorts and the fleet counts from the loaded trips and stations."""
    trips = warehouse.read(TRIPS.name)
    write_rider_cohorts(warehouse, trips)
    write_fleet_counts(warehouse, trips, warehouse.read(STATIONS.name))


def join_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Join each trip to its origin station (inner join) and destination station (left join)."""
    station_dim = stations.select(
        col("id").alias("station_id"),
        "name",
        "city",
        col("dpcapacity").alias("capacity"),
    )
    trip_keys = trips.select("trip_id", "from_station_id", "to_station_id")
    with_origin = join_role_playing_dimension(
        trip_keys, station_dim, "station_id", role="from", required=True
    )
    with_stations = join_role_playing_dimension(
        with_origin, station_dim, "station_id", role="to", required=False
    )
    return with_stations.drop("from_station_id", "to_station_id")
