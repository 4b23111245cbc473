"""Scheduled incremental loads of the music star schema, one date range per run."""

from dataclasses import replace
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.functions.dates import WeekdayNumbering
from starloom.operators.merges import insert_new_rows
from starloom.operators.periods import with_period
from starloom.operators.quality import check_has_rows, require_rows
from starloom.plans.music import dimensions, facts, staging
from starloom.plans.music.dimensions import ARTISTS, SONGS, TIME, USERS
from starloom.session import run_concurrently
from starloom.sources import paths
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Table, Warehouse

# Staged events and plays are partitioned by input file date. A run overwrites only the partitions
# for its own dates, so new dates are appended and retries are idempotent.
STAGING_EVENTS = replace(staging.DATED_STAGING_EVENTS, partition_by=("file_date",))
SONGPLAYS = TableSpec(
    "songplays",
    f"songplay_id STRING, {facts.SONGPLAYS.columns}, file_date DATE",
    partition_by=("file_date",),
)


def load_days(
    warehouse: Warehouse,
    log_template: str,
    songs: str,
    first_day: date,
    last_day: date,
    append_dimensions: bool = False,
) -> DataFrame:
    """Stage a date range of event files, then load and validate the fact and dimension tables.

    ``log_template`` is the daily path template, e.g. ``logs/{year}/{month:02d}/{day:02d}``; days
    without files are skipped. By default, dimensions are rebuilt from all data loaded so far. With
    ``append_dimensions``, only new rows from this run are inserted, which avoids scanning the full
    history. Returns the row counts, or fails if any fact or dimension table is empty.
    """
    staging_events = warehouse.create(STAGING_EVENTS)
    staging_songs = warehouse.create(staging.STAGING_SONGS)
    tables = {
        spec.name: warehouse.create(spec)
        for spec in (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
    }
    staged_days, _ = run_concurrently(
        warehouse.spark,
        lambda: _stage_days(
            staging_events, log_template, paths.days_between(first_day, last_day)
        ),
        lambda: staging_songs.reload(
            staging.read_songs_for_staging(warehouse.spark, songs)
        ),
    )

    plays = facts.extract_plays(staging_events.read())
    catalog = staging_songs.read()
    in_current_run = col("file_date").isin(staged_days)
    load_dimension = insert_new_rows if append_dimensions else Table.reload
    dimension_filter = in_current_run if append_dimensions else lit(True)

    def load_plays_and_time() -> None:
        fact_table = tables["songplays"]
        fact_table.replace_partitions(
            facts.build_songplays_with_hash_ids(plays.filter(in_current_run), catalog),
            staged_days,
        )
        songplays = fact_table.read().filter(dimension_filter)
        load_dimension(
            tables["time"],
            dimensions.distinct_times(
                songplays, {"weekday": WeekdayNumbering.SUNDAY_IS_0}
            ),
        )

    run_concurrently(
        warehouse.spark,
        load_plays_and_time,
        lambda: load_dimension(
            tables["users"], dimensions.distinct_users(plays.filter(dimension_filter))
        ),
        lambda: load_dimension(tables["songs"], dimensions.distinct_songs(catalog)),
        lambda: load_dimension(tables["artists"], dimensions.distinct_artists(catalog)),
    )
    loaded_dfs = {name: table.read() for name, table in tables.items()}
    require_rows(loaded_dfs)
    return check_has_rows(loaded_dfs)


def _stage_days(
    staging_table: Table, log_template: str, days: list[date]
) -> list[date]:
    """Stage the event files for ``days`` and return the days that had files."""
    files_by_day = paths.resolve_dated_paths(staging_table.spark, log_template, days)
    if files_by_day:
        events = staging.read_events_for_staging(
            staging_table.spark, list(chain.from_iterable(files_by_day.values()))
        )
        staging_table.replace_partitions(
            with_period(events, files_by_day, "file_date"), files_by_day, grouped=True
        )
    return list(files_by_day)
