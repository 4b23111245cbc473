"""Schemas and readers for the sources of all music jobs: the event log and the song catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.sources import paths
from starloom.sources.file_streams import stream_json_tree
from starloom.sources.json_lines import position_in_file, read_json_tree
from starloom.sources.tables import TableSpec

# Raw app event schema. ``ts`` and ``registration`` are epoch milliseconds, and ``userId``
# is empty for logged-out visitors.
EVENT_SCHEMA = """
    sessionId BIGINT, itemInSession INT, ts BIGINT, userId STRING, firstName STRING,
    lastName STRING, gender STRING, level STRING, location STRING, userAgent STRING,
    registration DOUBLE, auth STRING, page STRING, method STRING, status INT, artist STRING,
    song STRING, length DOUBLE
"""

# Song catalog schema. ``year`` is 0 if unknown.
SONG_SCHEMA = """
    song_id STRING, title STRING, duration DOUBLE, year INT, num_songs INT, artist_id STRING,
    artist_name STRING, artist_location STRING, artist_latitude DOUBLE, artist_longitude DOUBLE
"""

# Table specs for the same records, with source file metadata columns.
ACTIVITY_LOG = TableSpec("activity_log", f"{EVENT_SCHEMA.lower()}, file_date DATE")
SONG_CATALOG = TableSpec(
    "song_catalog", f"song_file STRING, line_no INT, {SONG_SCHEMA}"
)

# Sort keys that order each table's rows from earliest to latest.
EVENT_ORDER = ("ts", "sessionid", "iteminsession", "file_date")
CATALOG_ORDER = ("song_file", "line_no")


def read_events(spark: SparkSession, location: str) -> DataFrame:
    """Read JSON event files recursively."""
    return _lowercase_column_names(read_json_tree(spark, location, EVENT_SCHEMA))


def stream_events(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream JSON event files recursively, adding a ``file_date`` parsed from each file path."""
    events = stream_json_tree(spark, location, EVENT_SCHEMA, files_per_batch)
    return _lowercase_column_names(
        events.withColumn("file_date", paths.extract_file_date())
    )


def read_songs(spark: SparkSession, location: str) -> DataFrame:
    """Read JSON song catalog files recursively."""
    return read_json_tree(spark, location, SONG_SCHEMA)


def read_songs_with_position(spark: SparkSession, location: str) -> DataFrame:
    """Like :func:`read_songs`, with :data:`CATALOG_ORDER` columns that sort by path and line."""
    return read_songs(spark, location).withColumns(
        {"song_file": col("_metadata.file_path"), "line_no": position_in_file()}
    )


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.lower() for name in df.columns])
