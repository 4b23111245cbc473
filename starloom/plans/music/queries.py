"""Music dimension and keyed-table queries over the Parquet tables in a data directory."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from starloom.functions.dates import WeekdayNumbering
from starloom.functions.nulls import not_null
from starloom.functions.text import is_filled, null_if_missing
from starloom.functions.user_code import PythonFunction, apply_functions
from starloom.operators.keyed_tables import KeyedTableSpec, KeyedTable
from starloom.operators.merges import insert_ignore
from starloom.operators.ordering import split_into_range_batches, with_row_number
from starloom.operators.reports import union_labelled_reports
from starloom.plans.music import library, lookup_tables, plan_history, star_checks
from starloom.plans.music.event_files import filter_events_with_artist
from starloom.plans.music.facts import (
    audit_match_rules,
    build_songplays_with_hash_ids,
    extract_plays,
)
from starloom.plans.music.inputs import (
    ACTIVITY_LOG,
    CATALOG_ORDER,
    EVENT_ORDER,
    SONG_CATALOG,
)
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_table
from starloom.sources.warehouse import Warehouse


def music_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays that each song-matching rule matches, drops and duplicates."""
    return audit_match_rules(
        _read_plays(spark, data_dir), read_table(spark, data_dir, SONG_CATALOG)
    )


def event_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct event a dense, deterministic, 0-based surrogate key in event order."""
    events = read_table(spark, data_dir, ACTIVITY_LOG)
    distinct_events = events.select(
        "sessionid", "iteminsession", "file_date", "ts"
    ).distinct()
    return with_row_number(distinct_events, "event_key", EVENT_ORDER, start=0)


def library_last_write(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert the catalog into a library table keyed by artist and year, counting writes per key."""
    table = library.open_library(
        Warehouse.temporary(spark), key=["artist_name", "year"]
    )
    catalog = read_table(spark, data_dir, SONG_CATALOG)
    for batch_id, batch in enumerate(
        split_into_range_batches(catalog, "song_file", num_batches)
    ):
        table.upsert(batch, batch_id=batch_id)
    return table.read().select(
        *table.spec.key, "title", "song_id", "artist_location", "writes"
    )


def library_key_lookup(
    spark: SparkSession, data_dir: str, year: int = 1970
) -> DataFrame:
    """Upsert the catalog into a table keyed by year and title, and look up one year's titles."""
    table = library.open_library(Warehouse.temporary(spark), key=["year", "title"])
    table.upsert(read_table(spark, data_dir, SONG_CATALOG))
    matches = with_row_number(
        table.look_up(year, many=True), "position", ["title"]
    ).orderBy("position")
    return matches.select(*table.spec.key, "position", "artist_name", "artist_location")


def listeners_of_song(
    spark: SparkSession, data_dir: str, song: str = "Vorlan Skemi"
) -> DataFrame:
    """Upsert listening events into a table keyed by song, and look up the listeners of ``song``."""
    warehouse = Warehouse.temporary(spark)
    events = filter_events_with_artist(
        read_table(spark, data_dir, ACTIVITY_LOG)
    ).filter(is_filled(col("song")))
    lookup_tables.upsert_events(warehouse, lookup_tables.BY_SONG, events)
    return lookup_tables.song_listeners(warehouse, song)


def session_item_lookup(
    spark: SparkSession, data_dir: str, session_id: int = 388
) -> DataFrame:
    """Upsert listening events into a table keyed by session and item, and run four lookups.

    The lookups cover items 4 and 1 of the session, the table's maximum key (a hit), and the item
    after that key (a miss).
    """
    table = _build_lookup_table(spark, data_dir, lookup_tables.BY_SESSION)
    keys = {"item_4": (session_id, 4), "item_1": (session_id, 1)}
    (max_key,) = table.read().agg(F.max(struct(*table.spec.key))).first()
    if max_key:
        keys |= {"hit": max_key, "miss": (max_key.sessionid, max_key.iteminsession + 1)}
    return _run_lookups(table, lookup_tables.session_item, keys, ["bigint", "int"])


def user_session_lookup(
    spark: SparkSession, data_dir: str, user_id: str = "10", session_id: int = 182
) -> DataFrame:
    """Upsert listening events into a table keyed by user and session, and run three lookups.

    The lookups cover the given user and session, the session with the most rows (a hit), and that
    same session with an empty user ID (a miss).
    """
    table = _build_lookup_table(spark, data_dir, lookup_tables.BY_USER_SESSION)
    keys = {f"session_{session_id}": (user_id, session_id)}
    session_counts = table.read().groupBy("userid", "sessionid").count()
    longest = session_counts.orderBy(desc("count"), "sessionid", "userid").first()
    if longest:
        keys |= {"hit": longest[:2], "miss": ("", longest.sessionid)}
    return _run_lookups(table, lookup_tables.user_session, keys, ["string", "bigint"])


def user_plan_history(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Load the user plan history in batches by file date, replaying the first batch as a retry."""
    warehouse = Warehouse.temporary(spark)
    batches = split_into_range_batches(
        read_table(spark, data_dir, ACTIVITY_LOG), "file_date", num_batches
    )
    for batch in [*batches, batches[0]]:
        plan_history.update_history(warehouse, batch)
    return warehouse.table(plan_history.PLAN_HISTORY).read()


def titles_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Python UDFs with string, integer and boolean return types to every song title."""
    functions = {
        "title_lower": PythonFunction(lambda title: title and title.lower(), "string"),
        "pieces": PythonFunction(
            lambda title: 0 if title is None else title.count(",") + 1, "int"
        ),
        "has_title": PythonFunction(lambda title: title is not None, "boolean"),
    }
    catalog = read_table(spark, data_dir, SONG_CATALOG)
    return apply_functions(catalog, "title", functions).select(
        *CATALOG_ORDER, *functions
    )


def _read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_plays(read_table(spark, data_dir, ACTIVITY_LOG))


def _build_lookup_table(
    spark: SparkSession, data_dir: str, spec: KeyedTableSpec
) -> KeyedTable:
    """Build a lookup table from all events that have an artist.

    Empty strings are stored as null, consistent with the CSV files.
    """
    events = filter_events_with_artist(read_table(spark, data_dir, ACTIVITY_LOG))
    string_columns = [
        name for name, data_type in events.dtypes if data_type == "string"
    ]
    table = KeyedTable.create(Warehouse.temporary(spark), spec)
    table.upsert(
        events.withColumns(
            {name: null_if_missing(col(name)) for name in string_columns}
        )
    )
    return table


def _run_lookups(
    table: KeyedTable,
    lookup_fn: Callable,
    keys: Mapping[str, tuple],
    key_types: Sequence[str],
) -> DataFrame:
    """Union the results of named lookups, prefixing each row with the lookup name and key."""

    def run_lookup(key_values: tuple) -> DataFrame:
        key_fields = zip(key_values, key_types, table.spec.key)
        key_columns = [
            lit(value).try_cast(data_type).alias(name)
            for value, data_type, name in key_fields
        ]
        return lookup_fn(table.warehouse, *key_values).select(*key_columns, "*")

    return union_labelled_reports(
        {name: run_lookup(key_values) for name, key_values in keys.items()},
        "lookup_name",
    )
