"""Extract song plays and match them to the song catalog.

Events identify a song only by title, artist and length, so each star schema chooses which of the
three to use as join keys. Comparisons are exact, and nulls never match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    md5,
    struct,
    when,
)

from starloom.functions.dates import truncate_millis_to_second, to_utc_timestamp_ntz
from starloom.functions.nulls import not_null
from starloom.operators.merges import get_first_per_key
from starloom.sources.tables import TableSpec

PLAY_PAGE = "NextSong"

_STAR_COLUMN_MAPPING = {
    "sessionid": "session_id",
    "useragent": "user_agent",
    "firstname": "first_name",
    "lastname": "last_name",
}

# Join keys for each match rule, from least to most strict.
MATCH_RULES = {
    "title": ["song"],
    "title_artist": ["song", "artist"],
    "title_artist_duration": ["song", "artist", "length"],
}
_FULL_MATCH_COLUMNS = MATCH_RULES["title_artist_duration"]

SONGPLAYS = TableSpec(
    "songplays",
    """
    start_time TIMESTAMP, user_id STRING, level STRING, song_id STRING, artist_id STRING,
    session_id BIGINT, location STRING, user_agent STRING
    """,
)


def extract_plays(events: DataFrame) -> DataFrame:
    """Filter to song plays, apply the star schema's column names and drop unused columns."""
    return (
        events.filter(col("page") == PLAY_PAGE)
        .withColumns(
            {
                "start_time": truncate_millis_to_second(col("ts")),
                "user_id": col("userid").cast("string"),
            }
        )
        .withColumnsRenamed(_STAR_COLUMN_MAPPING)
        .drop("userid", "page", "auth", "method", "status", "registration")
    )


def matched_plays(plays: DataFrame, song_catalog: DataFrame, rule: str) -> DataFrame:
    """Join plays to the song catalog and deduplicate the result, dropping unmatched plays.

    Only the catalog is deduplicated before the join, to avoid an extra shuffle of wide play rows.
    """
    join_keys = MATCH_RULES[rule]
    songs = (
        _rename_to_event_columns(song_catalog)
        .select(*join_keys, "song_id", "artist_id")
        .distinct()
    )
    return plays.join(songs, join_keys).select(*SONGPLAYS.column_names).distinct()


def build_songplays_with_hash_ids(
    plays: DataFrame, song_catalog: DataFrame
) -> DataFrame:
    """Left join plays to every catalog record with the same title, artist and length.

    ``songplay_id`` is a hash of the session ID and start time. It needs no coordination between
    loads, but collides for plays in the same session and second.
    """
    start_time_str = to_utc_timestamp_ntz(col("start_time")).cast("string")
    songplay_id = md5(concat(col("session_id").cast("string"), start_time_str))
    joined = plays.join(
        _rename_to_event_columns(song_catalog), _FULL_MATCH_COLUMNS, "left"
    )
    return joined.withColumn("songplay_id", songplay_id)


def first_songs(song_catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog by title, artist and length, keeping the smallest song ID."""
    songs = _rename_to_event_columns(song_catalog).filter(not_null("song_id"))
    return get_first_per_key(
        songs, _FULL_MATCH_COLUMNS, order_by=["song_id", "artist_id"]
    )


def with_song_ids(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Add song and artist IDs from :func:`first_songs` to each play, or nulls if unmatched."""
    return plays.join(songs, _FULL_MATCH_COLUMNS, "left")


def audit_match_rules(plays: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """Count total, matched and ambiguous plays, and play-song pairs, for each match rule.

    Pairs are counted by multiplying per-key counts, without materializing the join.
    """
    combined = plays.select(
        *_FULL_MATCH_COLUMNS, lit(True).alias("is_play")
    ).unionByName(
        _rename_to_event_columns(song_catalog).select(
            *_FULL_MATCH_COLUMNS, lit(False).alias("is_play")
        )
    )
    key_counts = (
        combined.groupBy(*_FULL_MATCH_COLUMNS)
        .agg(
            count_if("is_play").alias("plays"),
            count_if(~col("is_play")).alias("records"),
        )
        .select(
            inline(array(*map(_match_key_for_rule, MATCH_RULES))), "plays", "records"
        )
        .groupBy("match_rule", "is_complete", *_FULL_MATCH_COLUMNS)
        .agg(F.sum("plays").alias("plays"), F.sum("records").alias("records"))
    )
    play_count = col("plays")
    match_count = when(col("is_complete"), col("records")).otherwise(0)
    metrics = {
        "plays": play_count,
        "matched_plays": when(match_count > 0, play_count),
        "ambiguous_plays": when(match_count > 1, play_count),
        "pairs": play_count * match_count,
    }

    def sum_metrics(rule: str) -> Column:
        sums = [
            coalesce(F.sum(when(col("match_rule") == rule, value)), lit(0)).alias(name)
            for name, value in metrics.items()
        ]
        return struct(lit(rule).alias("match_rule"), *sums)

    return key_counts.agg(array(*map(sum_metrics, MATCH_RULES)).alias("rules")).select(
        inline("rules")
    )


def _match_key_for_rule(rule: str) -> Column:
    """Build the join key struct for a rule, with nulls for the columns it ignores."""
    join_keys = MATCH_RULES[rule]
    is_complete = array_min(array(*[col(name).isNotNull() for name in join_keys]))
    key_fields = [
        when(lit(name in join_keys), col(name)).alias(name)
        for name in _FULL_MATCH_COLUMNS
    ]
    return struct(
        lit(rule).alias("match_rule"), is_complete.alias("is_complete"), *key_fields
    )


def _rename_to_event_columns(song_catalog: DataFrame) -> DataFrame:
    """Select the catalog's IDs and join keys, renaming the keys to match the event log."""
    return song_catalog.select(
        col("title").alias("song"),
        col("artist_name").alias("artist"),
        col("duration").alias("length"),
        "song_id",
        "artist_id",
    )
