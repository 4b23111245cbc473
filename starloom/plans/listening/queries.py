"""Listening reports over the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.nulls import not_null
from starloom.functions.user_code import SqlFunction, run_sql
from starloom.operators.ranking import count_values, top_k_by_frequency
from starloom.operators.skew import repartition_for_skew_join
from starloom.plans.listening import audience, journeys
from starloom.plans.music.facts import first_songs, extract_plays, with_song_ids
from starloom.plans.music.inputs import ACTIVITY_LOG, SONG_CATALOG
from starloom.sources.tables import read_table

UTC_HOUR = SqlFunction("millis BIGINT", "INT", "pmod(millis, 86400000) DIV 3600000")

PLAYS_PER_HOUR = """
    SELECT hour, count(*) AS plays
    FROM (SELECT utc_hour(ts) AS hour FROM listening_events WHERE page = 'NextSong')
    GROUP BY hour
"""


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a user ID and a session ID, the input to per-user analysis."""
    return journeys.filter_identified_events(_events(spark, data_dir)).select(
        "userid",
        "sessionid",
        "iteminsession",
        "ts",
        "firstname",
        "page",
        "level",
        "song",
    )


def downgrade_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event with the user's downgrade count at or after that event."""
    return journeys.label_phases(_events(spark, data_dir))


def home_visit_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's listening activity into periods that start at a home page visit."""
    return journeys.label_periods(_events(spark, data_dir))


def plays_between_home_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of songs played between home page visits."""
    return journeys.mean_plays_per_period(_events(spark, data_dir))


def session_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user session's plays, numbered in item order, with the listener's name."""
    return journeys.build_playlists(_events(spark, data_dir))


def plays_per_hour_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per UTC hour of the day using Spark SQL and a registered function."""
    tables = {"listening_events": _events(spark, data_dir)}
    return run_sql(spark, PLAYS_PER_HOUR, tables, {"utc_hour": UTC_HOUR})


def top_artists(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` artists by play count."""
    return top_k_by_frequency(
        extract_plays(_events(spark, data_dir)), "artist", "plays", k
    )


def song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per full song title."""
    titles = extract_plays(_events(spark, data_dir)).select(col("song").alias("title"))
    return count_values(titles.filter(not_null("title")), "title", "plays")


def top_songs_by_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` catalog songs by play count per month and subscription level."""
    plays = extract_plays(_events(spark, data_dir))
    songs = first_songs(read_table(spark, data_dir, SONG_CATALOG))
    return audience.rank_monthly_songs(
        with_song_ids(plays, repartition_for_skew_join(songs)), k
    )


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per day, per month and overall."""
    return audience.estimate_listeners(extract_plays(_events(spark, data_dir)))


def users_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users by gender."""
    return audience.count_distinct_users_by(_events(spark, data_dir), "gender")


def pages_not_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages with no visits from logged-out users."""
    return audience.find_pages_without_logged_out_visits(_events(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACTIVITY_LOG)
