"""Full refresh of the music star schema, with NOT NULL constraints and sequential songplay IDs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starloom.functions.dates import WeekdayNumbering
from starloom.operators.constraints import (
    rejects_of,
    validate_and_reload,
    split_rejected,
)
from starloom.operators.ordering import with_row_number
from starloom.plans.music import dimensions, staging
from starloom.plans.music.dimensions import TIME
from starloom.plans.music.facts import matched_plays, extract_plays
from starloom.plans.music.staging import STAGING_EVENTS, STAGING_SONGS
from starloom.session import run_concurrently
from starloom.sources.scratch import cached
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse

# Songplays and users are both bucketed by user_id, so they join without a shuffle.
SONGPLAYS = TableSpec(
    "songplays",
    """
    songplay_id BIGINT, start_time TIMESTAMP NOT NULL, user_id STRING NOT NULL, level STRING,
    song_id STRING NOT NULL, artist_id STRING NOT NULL, session_id BIGINT NOT NULL,
    location STRING, user_agent STRING
    """,
    key=("songplay_id",),
    bucket_by="user_id",
    sort_by=("start_time",),
)
USERS = replace(dimensions.USERS, bucket_by="user_id")
SONGS = TableSpec(
    "songs",
    """
    song_id STRING NOT NULL, title STRING, artist_id STRING NOT NULL, year INT NOT NULL,
    duration DOUBLE NOT NULL
    """,
    sort_by=("year", "song_id"),
)
ARTISTS = TableSpec(
    "artists",
    """
    artist_id STRING NOT NULL, name STRING NOT NULL, location STRING, latitude DOUBLE,
    longitude DOUBLE
    """,
)


def create_tables(warehouse: Warehouse) -> None:
    """Drop and recreate the two staging tables and the five star schema tables."""
    for spec in (STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME):
        warehouse.recreate(spec)


def load_tables(warehouse: Warehouse, logs: str, songs: str) -> None:
    """Stage both JSON sources and load the star schema, joining plays to songs on title and artist.

    Rows that violate a NOT NULL constraint are quarantined in ``<table>_rejected``.
    """
    spark, table = warehouse.spark, warehouse.table
    events = staging.read_events_for_staging(spark, logs, staging.event_json_paths())
    run_concurrently(
        spark,
        lambda: table(STAGING_EVENTS).reload(events),
        lambda: table(STAGING_SONGS).reload(
            staging.read_songs_for_staging(spark, songs)
        ),
    )

    plays = extract_plays(table(STAGING_EVENTS).read())
    catalog = table(STAGING_SONGS).read()
    time_dimension = dimensions.distinct_times(
        plays, {"weekday": WeekdayNumbering.SUNDAY_IS_0}
    )
    run_concurrently(
        spark,
        lambda: _load_fact(warehouse, matched_plays(plays, catalog, "title_artist")),
        lambda: table(USERS).reload(dimensions.distinct_users(plays)),
        lambda: validate_and_reload(table(SONGS), dimensions.distinct_songs(catalog)),
        lambda: validate_and_reload(
            table(ARTISTS), dimensions.distinct_artists(catalog)
        ),
        lambda: table(TIME).reload(time_dimension),
    )


def _load_fact(warehouse: Warehouse, matched_df: DataFrame) -> None:
    fact_table = warehouse.table(SONGPLAYS)
    rejects_table = warehouse.create(rejects_of(SONGPLAYS))
    with cached(matched_df):
        valid_df, rejected_df = split_rejected(matched_df, SONGPLAYS)
        run_concurrently(
            warehouse.spark,
            lambda: fact_table.reload(
                with_row_number(valid_df, "songplay_id", start=0)
            ),
            lambda: rejects_table.reload(
                rejected_df.withColumn("songplay_id", lit(None))
            ),
        )
