"""Consolidate daily CSV event files and export the JSON event log to CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.text import is_filled
from starloom.plans.music.inputs import read_events
from starloom.sources.delimited import CSV, Dialect, read_delimited, write_delimited
from starloom.sources.tables import TableSpec

# ``ts`` is a double because daily files saved from a spreadsheet use scientific notation (1.54E+12).
DAILY_EVENTS = TableSpec(
    "daily_events",
    """
    artist STRING, auth STRING, firstname STRING, gender STRING, iteminsession INT,
    lastname STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING,
    registration DOUBLE, sessionid BIGINT, song STRING, status INT, ts DOUBLE, userid STRING
    """,
)
CONSOLIDATED_EVENTS = TableSpec(
    "consolidated_events",
    """
    artist STRING, firstname STRING, gender STRING, iteminsession INT, lastname STRING,
    length DOUBLE, level STRING, location STRING, sessionid BIGINT, song STRING, userid STRING
    """,
)
_FULLY_QUOTED = Dialect(quote_all=True)


def filter_events_with_artist(events: DataFrame) -> DataFrame:
    """Return events with a non-empty artist, regardless of page."""
    return events.filter(is_filled(col("artist")))


def read_daily_events(
    spark: SparkSession, location: str, dialect: Dialect = CSV
) -> DataFrame:
    """Read daily CSV files recursively, adding each row's source file as ``path``."""
    return read_delimited(
        spark, location, DAILY_EVENTS.schema, dialect, recursive=True, path_in="path"
    )


def write_consolidated(events: DataFrame, output: str) -> None:
    """Write events that have an artist as a single, fully quoted CSV dataset."""
    write_delimited(
        CONSOLIDATED_EVENTS.conform(filter_events_with_artist(events)),
        output,
        _FULLY_QUOTED,
    )


def read_consolidated(spark: SparkSession, location: str) -> DataFrame:
    """Read a dataset written by :func:`write_consolidated`."""
    return read_delimited(spark, location, CONSOLIDATED_EVENTS.schema, _FULLY_QUOTED)


def consolidate_events(
    spark: SparkSession, events: str, output: str, dialect: Dialect = CSV
) -> None:
    """Consolidate daily event CSV files into one dataset, keeping only rows with an artist."""
    write_consolidated(read_daily_events(spark, events, dialect), output)


def export_events(spark: SparkSession, logs: str, output: str) -> None:
    """Export all columns of the JSON event log as CSV with a header."""
    write_delimited(read_events(spark, logs), output)
