"""Load the music star schema with unique keys enforced in each table and one fact row per play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from starloom.functions.dates import WeekdayNumbering
from starloom.operators.constraints import rejects_of, split_rejected
from starloom.operators.merges import insert_ignore
from starloom.operators.ranking import count_values
from starloom.operators.reports import union_labelled_reports
from starloom.plans.music import dimensions
from starloom.plans.music.dimensions import CURRENT_USERS, TIME
from starloom.plans.music.facts import first_songs, extract_plays, with_song_ids
from starloom.plans.music.inputs import (
    CATALOG_ORDER,
    read_songs_with_position,
    stream_events,
)
from starloom.session import run_concurrently
from starloom.sources.file_streams import load_batches
from starloom.sources.scratch import materialize
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Table, Warehouse

SONGPLAYS = TableSpec(
    "songplays",
    """
    songplay_id BIGINT, start_time TIMESTAMP NOT NULL, user_id STRING NOT NULL, level STRING,
    song_id STRING, artist_id STRING, session_id BIGINT NOT NULL, location STRING,
    user_agent STRING, batch_id BIGINT
    """,
    key=("songplay_id",),
    partition_by=("batch_id",),
)
SONGS = TableSpec(
    "songs",
    """
    song_id STRING NOT NULL, title STRING NOT NULL, artist_id STRING NOT NULL, year INT,
    duration DOUBLE
    """,
    key=("song_id",),
)
ARTISTS = TableSpec(
    "artists",
    """
    artist_id STRING NOT NULL, name STRING NOT NULL, location STRING, latitude DOUBLE,
    longitude DOUBLE
    """,
    key=("artist_id",),
)


def build_keyed_star(
    warehouse: Warehouse, logs: str, songs: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Recreate the keyed star schema, load songs and then logs, and report rejected rows.

    If interrupted, :func:`load_logs` resumes from the first incomplete batch.
    """
    create_tables(warehouse)
    load_songs(warehouse, songs)
    load_logs(warehouse, logs, files_per_batch)
    return rejection_report(warehouse)


def create_tables(warehouse: Warehouse) -> None:
    """Drop and recreate the five keyed tables and the reject tables."""
    validated_specs = (SONGPLAYS, SONGS, ARTISTS)
    for spec in (
        *validated_specs,
        CURRENT_USERS,
        TIME,
        *map(rejects_of, validated_specs),
    ):
        warehouse.recreate(spec)


def load_songs(warehouse: Warehouse, songs: str) -> None:
    """Insert the first valid record for each new song and artist, ordered by file path and line."""
    song_catalog = materialize(read_songs_with_position(warehouse.spark, songs))
    valid_songs, rejected_songs = split_rejected(song_catalog, SONGS)
    valid_artists, rejected_artists = split_rejected(
        dimensions.as_artists(song_catalog), ARTISTS
    )
    run_concurrently(
        warehouse.spark,
        lambda: insert_ignore(warehouse.table(SONGS), valid_songs, CATALOG_ORDER),
        lambda: insert_ignore(warehouse.table(ARTISTS), valid_artists, CATALOG_ORDER),
        lambda: warehouse.table(rejects_of(SONGS)).reload(rejected_songs),
        lambda: warehouse.table(rejects_of(ARTISTS)).reload(rejected_artists),
    )


def load_logs(warehouse: Warehouse, logs: str, files_per_batch: int = 10_000) -> None:
    """Incrementally load new log files in batches; completed batches persist across restarts."""
    get_table = warehouse.table
    fact_table = get_table(SONGPLAYS)
    artist_names = (
        get_table(ARTISTS).read().select("artist_id", col("name").alias("artist_name"))
    )
    songs = materialize(
        first_songs(get_table(SONGS).read().join(artist_names, "artist_id"))
    )

    def process_batch(plays: DataFrame, batch_id: int) -> None:
        batch_plays = plays.withColumn("batch_id", lit(batch_id))
        valid_plays, rejected_plays = split_rejected(
            batch_plays, SONGPLAYS, empty_is_missing=True
        )
        songplays = with_song_ids(valid_plays, songs).withColumn(
            "songplay_id",
            monotonically_increasing_id() + _get_next_songplay_id(fact_table, batch_id),
        )
        rejected_plays = rejected_plays.withColumns(
            dict.fromkeys(["songplay_id", "song_id", "artist_id"], lit(None))
        )
        time_dim = dimensions.distinct_times(
            plays, {"weekday": WeekdayNumbering.MONDAY_IS_0}
        )
        run_concurrently(
            warehouse.spark,
            lambda: fact_table.replace_partitions(songplays, [batch_id]),
            lambda: get_table(rejects_of(SONGPLAYS)).replace_partitions(
                rejected_plays, [batch_id]
            ),
            lambda: dimensions.upsert_users(get_table(CURRENT_USERS), plays),
            lambda: insert_ignore(get_table(TIME), time_dim),
        )

    load_batches(
        extract_plays(stream_events(warehouse.spark, logs, files_per_batch)),
        process_batch,
        fact_table,
    )


def rejection_report(warehouse: Warehouse) -> DataFrame:
    """Count rejected rows by table and rejection reasons."""
    counts = {
        spec.name: count_values(
            warehouse.table(rejects_of(spec)).read(), "reasons", "rows"
        )
        for spec in (SONGPLAYS, SONGS, ARTISTS)
    }
    return union_labelled_reports(counts, "table_name")


def _get_next_songplay_id(fact_table: Table, batch_id: int) -> int:
    """Return the starting ``songplay_id`` for a batch.

    IDs increase across batches, so only the latest non-empty prior batch needs to be read.
    """
    for prior_batch_id in reversed(range(batch_id)):
        max_id_row = (
            fact_table.read()
            .filter(col("batch_id") == prior_batch_id)
            .agg(F.max("songplay_id"))
            .first()
        )
        if max_id_row[0] is not None:
            return max_id_row[0] + 1
    return 0
