"""Data quality audits for the Parquet tables in a directory.

Pass any report with a ``passed`` column to :func:`starloom.operators.quality.enforce_checks` to
fail the job when a check fails.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from starloom.functions.text import split_on_commas
from starloom.operators import profiling
from starloom.operators.quality import (
    check_foreign_key,
    check_has_rows,
    check_unique_key,
)
from starloom.operators.reports import union_reports
from starloom.plans.bikes.tables import BIKE_STATIONS, BIKE_TRIPS
from starloom.plans.cities.files import CITY_POINTS
from starloom.plans.music.facts import extract_plays
from starloom.plans.music.inputs import ACTIVITY_LOG, SONG_CATALOG
from starloom.plans.posts.fields import FORUM_POSTS
from starloom.plans.reviews.columnar import PRODUCT_REVIEWS
from starloom.plans.titles.inputs import TITLE_TABLES, TitleSources
from starloom.plans.weblogs.parsing import ACCESS_LOG
from starloom.sources.tables import read_table

INPUT_TABLES = (
    ACTIVITY_LOG,
    SONG_CATALOG,
    *TITLE_TABLES,
    BIKE_TRIPS,
    BIKE_STATIONS,
    ACCESS_LOG,
    PRODUCT_REVIEWS,
    CITY_POINTS,
    FORUM_POSTS,
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every input table and flag the empty ones."""
    return check_has_rows(
        {spec.name: read_table(spark, data_dir, spec) for spec in INPUT_TABLES}
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and empty strings in each column of the event log."""
    return profiling.count_missing(read_table(spark, data_dir, ACTIVITY_LOG))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each event field."""
    return profiling.describe(
        read_table(spark, data_dir, ACTIVITY_LOG).drop("file_date")
    )


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each event log column to help choose keys and table layouts."""
    return profiling.estimate_distinct_counts(read_table(spark, data_dir, ACTIVITY_LOG))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the candidate primary keys, including the columns hashed into the play ID."""
    events = read_table(spark, data_dir, ACTIVITY_LOG)
    songs = read_table(spark, data_dir, SONG_CATALOG)
    return union_reports(
        [
            check_unique_key("event", events, ["sessionid", "iteminsession"]),
            check_unique_key(
                "play_id", extract_plays(events), ["session_id", "start_time"]
            ),
            check_unique_key("song", songs, ["song_id"]),
            check_unique_key("song_match", songs, ["title", "artist_name", "duration"]),
            check_unique_key(
                "trip", read_table(spark, data_dir, BIKE_TRIPS), ["trip_id"]
            ),
            check_unique_key(
                "station", read_table(spark, data_dir, BIKE_STATIONS), ["id"]
            ),
        ]
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign keys that have no matching row in their parent table."""
    songs = read_table(spark, data_dir, SONG_CATALOG)
    artists = songs.filter(col("artist_name").isNotNull())
    trips = read_table(spark, data_dir, BIKE_TRIPS)
    stations = read_table(spark, data_dir, BIKE_STATIONS)
    films = TitleSources.from_parquet(spark, data_dir)
    directors = films.crew.select(
        explode(split_on_commas(col("directors"))).alias("director")
    )
    return union_reports(
        [
            check_foreign_key(
                "song_artist", songs, artists, {"artist_id": "artist_id"}
            ),
            check_foreign_key("trip_from", trips, stations, {"from_station_id": "id"}),
            check_foreign_key("trip_to", trips, stations, {"to_station_id": "id"}),
            check_foreign_key(
                "crew_title", films.crew, films.titles, {"tconst": "tconst"}
            ),
            check_foreign_key(
                "rating_title", films.ratings, films.titles, {"tconst": "tconst"}
            ),
            check_foreign_key(
                "director_name", directors, films.names, {"director": "nconst"}
            ),
        ]
    )
