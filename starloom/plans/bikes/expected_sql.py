"""Expected results for this package's queries, implemented independently in DuckDB SQL."""

BIKE_TRIPS_QUARANTINE = """
    SELECT trip_id, reasons = '' AS accepted, reasons
    FROM (
        SELECT trip_id, concat_ws(
            ',',
            CASE WHEN bikeid IS NULL THEN 'missing:bikeid' END,
            CASE WHEN end_time IS NULL THEN 'missing:end_time' END,
            CASE WHEN from_station_id IS NULL THEN 'missing:from_station_id' END,
            CASE WHEN coalesce(from_station_name, '') = '' THEN 'missing:from_station_name' END,
            CASE WHEN to_station_id IS NULL THEN 'missing:to_station_id' END,
            CASE WHEN coalesce(to_station_name, '') = '' THEN 'missing:to_station_name' END,
            CASE WHEN tripduration IS NULL THEN 'missing:tripduration' END,
            CASE WHEN length(from_station_name) > 100 THEN 'too_long:from_station_name' END,
            CASE WHEN length(gender) > 6 THEN 'too_long:gender' END,
            CASE WHEN length(to_station_name) > 100 THEN 'too_long:to_station_name' END,
            CASE WHEN length(usertype) > 20 THEN 'too_long:usertype' END
        ) AS reasons
        FROM bike_trips
    )
"""

BIKE_RIDER_COHORTS = """
    SELECT 'older' AS cohort, trip_id, start_time, birthyear,
           min(birthyear) OVER () AS extreme_birthyear
    FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945
    UNION ALL
    SELECT 'younger', trip_id, start_time, birthyear, max(birthyear) OVER ()
    FROM bike_trips WHERE birthyear > 2000
"""

BIKE_FLEET_COUNTS = """
    SELECT 'lifetime_rides' AS table_name, bikeid, NULL::VARCHAR AS city, count(bikeid) AS total
    FROM bike_trips GROUP BY bikeid
    UNION ALL
    SELECT 'city_station_counts', NULL, city, count(city) FROM bike_stations GROUP BY city
"""

BIKE_TRIP_STATIONS = """
    SELECT trip_id, origin.name AS from_name, origin.city AS from_city,
           origin.dpcapacity AS from_capacity, destination.name AS to_name,
           destination.city AS to_city, destination.dpcapacity AS to_capacity
    FROM bike_trips
    JOIN bike_stations origin ON origin.id = from_station_id
    LEFT JOIN bike_stations destination ON destination.id = to_station_id
"""
