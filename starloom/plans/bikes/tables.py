"""Schemas and constraints for the bike-share tables."""

from starloom.sources.tables import TableSpec

TRIPS = TableSpec(
    "trips",
    """
    trip_id BIGINT NOT NULL, start_time TIMESTAMP_NTZ NOT NULL, end_time TIMESTAMP_NTZ NOT NULL,
    bikeid BIGINT NOT NULL, tripduration DECIMAL(16,2) NOT NULL, from_station_id BIGINT NOT NULL,
    from_station_name VARCHAR(100) NOT NULL, to_station_id BIGINT NOT NULL,
    to_station_name VARCHAR(100) NOT NULL, usertype VARCHAR(20), gender VARCHAR(6), birthyear INT
    """,
)
STATIONS = TableSpec(
    "stations",
    """
    id BIGINT NOT NULL, name VARCHAR(250) NOT NULL, city VARCHAR(100) NOT NULL,
    latitude DECIMAL(9,6) NOT NULL, longitude DECIMAL(9,6) NOT NULL, dpcapacity INT NOT NULL,
    online_date TIMESTAMP_NTZ NOT NULL
    """,
)

# Trips partitioned by source file month, so each month can be reloaded independently.
MONTHLY_TRIPS = TableSpec(
    "monthly_trips", f"{TRIPS.columns}, file_month DATE", partition_by=("file_month",)
)

# Raw, unvalidated Parquet input tables.
BIKE_TRIPS = TableSpec("bike_trips", MONTHLY_TRIPS.columns)
BIKE_STATIONS = TableSpec("bike_stations", STATIONS.columns)
