"""Load raw JSON into typed staging tables as the first step of a warehouse load."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.functions.numbers import parse_digits, whole_part
from starloom.plans.music.inputs import EVENT_SCHEMA, SONG_SCHEMA
from starloom.sources.json_lines import read_fields_by_name, read_fields_by_path
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse

STAGING_EVENTS = TableSpec(
    "staging_events",
    """
    artist STRING, auth STRING, firstname STRING, gender STRING, iteminsession INT,
    lastname STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING,
    registration BIGINT, sessionid BIGINT, song STRING, status INT, ts BIGINT, useragent STRING,
    userid BIGINT
    """,
)
STAGING_SONGS = TableSpec("staging_songs", SONG_SCHEMA)

# Incremental loads also record the date of each event's source file.
DATED_STAGING_EVENTS = TableSpec(
    "staging_events", f"{STAGING_EVENTS.columns}, file_date DATE"
)


def event_json_paths() -> dict[str, str]:
    """Map each staging column to its JSONPath in the raw event."""
    return {
        key.lower(): f"$.{key}" for key in StructType.fromDDL(EVENT_SCHEMA).fieldNames()
    }


def cast_numeric_columns(events: DataFrame) -> DataFrame:
    """Cast user ID and registration time to integers; guest and empty IDs become null."""
    return events.withColumns(
        {
            "userid": parse_digits(col("userid")),
            "registration": whole_part(col("registration").cast("string")),
        }
    )


def read_events_for_staging(
    spark: SparkSession,
    path: str | Sequence[str],
    json_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read JSON events into the staging schema.

    Fields are matched by ``json_paths`` if given, otherwise by case-insensitive name.
    """
    if json_paths:
        raw_events = read_fields_by_path(spark, path, json_paths)
    else:
        raw_events = read_fields_by_name(spark, path, STAGING_EVENTS.column_names)
    return STAGING_EVENTS.conform(cast_numeric_columns(raw_events))


def read_songs_for_staging(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON song records into the staging schema, matching fields by case-insensitive name."""
    return STAGING_SONGS.conform(
        read_fields_by_name(spark, path, STAGING_SONGS.column_names)
    )


def stage_events(
    warehouse: Warehouse, logs: str, json_paths: Mapping[str, str] | None = None
) -> None:
    """Append JSON event files to the staging table, creating it if it is missing."""
    warehouse.create(STAGING_EVENTS).append(
        read_events_for_staging(warehouse.spark, logs, json_paths)
    )
