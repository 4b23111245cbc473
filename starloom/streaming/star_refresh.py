"""Incremental refresh of the music star schema from a stream of event files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from starloom.functions.dates import WeekdayNumbering
from starloom.operators.merges import insert_ignore
from starloom.operators.quality import DataQualityError, require_rows
from starloom.plans.music import dimensions, facts
from starloom.plans.music.dimensions import ARTISTS, CURRENT_USERS, SONGS, TIME
from starloom.plans.music.inputs import (
    CATALOG_ORDER,
    read_songs_with_position,
    stream_events,
)
from starloom.session import run_concurrently
from starloom.sources.file_streams import load_batches
from starloom.sources.scratch import materialize
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SONGPLAYS = TableSpec(
    "songplays",
    f"songplay_id STRING, {facts.SONGPLAYS.columns}, batch_id BIGINT",
    partition_by=("batch_id",),
)


def refresh_star(
    warehouse: Warehouse,
    logs: str,
    catalog_df: DataFrame,
    files_per_batch: int | None = None,
    enforcing: bool = False,
) -> None:
    """Refresh the star schema from the song catalog and all new event files.

    Each micro-batch overwrites its own fact table partition and merges into the dimensions, so
    replaying a batch after an interruption is idempotent. After each batch, an empty table logs a
    warning, or fails the run if ``enforcing`` is set.
    """
    spark = warehouse.spark
    specs = (SONGPLAYS, CURRENT_USERS, SONGS, ARTISTS, TIME)
    tables = {spec.name: warehouse.create(spec) for spec in specs}
    run_concurrently(
        spark,
        lambda: insert_ignore(tables["songs"], catalog_df, CATALOG_ORDER),
        lambda: insert_ignore(
            tables["artists"], dimensions.as_artists(catalog_df), CATALOG_ORDER
        ),
    )

    def process_batch(plays_df: DataFrame, batch_id: int) -> None:
        songplays_df = facts.build_songplays_with_hash_ids(
            plays_df, catalog_df
        ).withColumn("batch_id", lit(batch_id))
        time_df = dimensions.distinct_times(
            plays_df, {"weekday": WeekdayNumbering.SUNDAY_IS_0}
        )
        run_concurrently(
            spark,
            lambda: tables["songplays"].replace_partitions(songplays_df, [batch_id]),
            lambda: dimensions.upsert_users(tables["users"], plays_df),
            lambda: insert_ignore(tables["time"], time_df),
        )
        try:
            require_rows({name: table.read() for name, table in tables.items()})
        except DataQualityError as error:
            if enforcing:
                raise
            log.warning("After batch %d: %s", batch_id, error)

    plays_stream = facts.extract_plays(stream_events(spark, logs, files_per_batch))
    load_batches(plays_stream, process_batch, tables["songplays"])


def refresh_star_from_files(
    warehouse: Warehouse,
    logs: str,
    songs: str,
    files_per_batch: int | None = None,
    enforcing: bool = False,
) -> None:
    """Refresh the star schema from a directory tree of JSON song files and all new event files."""
    catalog_df = materialize(read_songs_with_position(warehouse.spark, songs))
    refresh_star(warehouse, logs, catalog_df, files_per_batch, enforcing)


def listener_summary(warehouse: Warehouse) -> DataFrame:
    """Return each user's current subscription level and play statistics from the star schema."""
    play_stats_df = (
        warehouse.read(SONGPLAYS.name)
        .groupBy("user_id")
        .agg(
            count("*").alias("fact_rows"),
            count("song_id").alias("matched_rows"),
            count_distinct("song_id").alias("songs"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
    )
    users_df = warehouse.table(CURRENT_USERS).read()
    return users_df.select("user_id", "level").join(play_stats_df, "user_id")
