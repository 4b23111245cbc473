"""Denormalized event tables, one per access pattern, so each query is a single key lookup."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from starloom.operators.keyed_tables import KeyedTableSpec, KeyedTable
from starloom.operators.ordering import with_row_number
from starloom.operators.profiling import count_missing
from starloom.operators.quality import check_unique_key
from starloom.plans.music import event_files
from starloom.session import run_concurrently
from starloom.sources import paths
from starloom.sources.delimited import CSV, Dialect
from starloom.sources.scratch import cached
from starloom.sources.warehouse import Warehouse

# Each table stores the source file date so that rows from the latest file take precedence.
BY_SESSION = KeyedTableSpec(
    "by_session",
    "sessionid BIGINT, iteminsession INT, artist STRING, song STRING, length FLOAT, file_date DATE",
    key=("sessionid", "iteminsession"),
    order_by=("file_date",),
)
BY_USER_SESSION = KeyedTableSpec(
    "by_user_session",
    """
    userid STRING, sessionid BIGINT, iteminsession INT, artist STRING, song STRING,
    firstname STRING, lastname STRING, file_date DATE
    """,
    key=("userid", "sessionid", "iteminsession"),
    order_by=("file_date",),
)
BY_SONG = KeyedTableSpec(
    "by_song",
    """
    song STRING, sessionid BIGINT, iteminsession INT, firstname STRING, lastname STRING,
    file_date DATE
    """,
    key=("song", "sessionid", "iteminsession"),
    order_by=("file_date",),
)
LOOKUP_TABLES = (BY_SESSION, BY_USER_SESSION, BY_SONG)


def build_lookup_tables(
    warehouse: Warehouse, events: str, consolidated: str, dialect: Dialect = CSV
) -> None:
    """Consolidate daily event CSV files and upsert them into the three lookup tables.

    The consolidated files are written to a new location. The ``event_nulls`` and
    ``event_key_check`` tables report missing values and key uniqueness in the input.
    """
    daily_events = event_files.read_daily_events(warehouse.spark, events, dialect)
    dated_events = daily_events.withColumn(
        "file_date", paths.extract_file_date("path")
    ).drop("path")
    with cached(event_files.filter_events_with_artist(dated_events)) as plays:
        null_counts = count_missing(event_files.CONSOLIDATED_EVENTS.conform(plays))
        key_check = check_unique_key("session_item", plays, BY_SESSION.key)
        run_concurrently(
            warehouse.spark,
            *[partial(upsert_events, warehouse, spec, plays) for spec in LOOKUP_TABLES],
            lambda: event_files.write_consolidated(plays, consolidated),
            lambda: warehouse.replace("event_nulls", null_counts),
            lambda: warehouse.replace("event_key_check", key_check),
        )


def upsert_events(
    warehouse: Warehouse, spec: KeyedTableSpec, events: DataFrame
) -> None:
    """Upsert events into a lookup table, creating it if it does not exist."""
    KeyedTable.create(warehouse, spec).upsert(events)


def compact_lookup_tables(warehouse: Warehouse) -> None:
    """Compact the lookup tables to reduce the number of files read per lookup."""
    run_concurrently(
        warehouse.spark,
        *[KeyedTable(warehouse, spec).compact for spec in LOOKUP_TABLES],
    )


def session_item(warehouse: Warehouse, sessionid: int, iteminsession: int) -> DataFrame:
    """Look up the song played at a given item in a session."""
    plays = KeyedTable(warehouse, BY_SESSION).look_up(sessionid, iteminsession)
    return plays.select("artist", "song", "length")


def user_session(warehouse: Warehouse, userid: str, sessionid: int) -> DataFrame:
    """Look up the songs a user played in a session, in item order."""
    plays = KeyedTable(warehouse, BY_USER_SESSION).look_up(userid, sessionid)
    session_window = Window.partitionBy("userid", "sessionid").orderBy("iteminsession")
    numbered = plays.withColumn("position", row_number().over(session_window)).orderBy(
        "position"
    )
    return numbered.select(
        "iteminsession", "position", "artist", "song", "firstname", "lastname"
    )


def song_listeners(warehouse: Warehouse, song: str) -> DataFrame:
    """Look up a song's listeners, one row per play. Matching rows are read in parallel."""
    plays = KeyedTable(warehouse, BY_SONG).look_up(song, many=True)
    numbered = with_row_number(plays, "position", BY_SONG.key).orderBy("position")
    return numbered.select(
        "sessionid", "iteminsession", "position", "firstname", "lastname"
    )
