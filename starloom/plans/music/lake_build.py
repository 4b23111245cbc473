"""Write the music star schema as plain Parquet directories for readers without a metastore."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, year

from starloom.functions.dates import WeekdayNumbering, to_utc_timestamp_ntz
from starloom.plans.music import dimensions
from starloom.plans.music.facts import SONGPLAYS, matched_plays, extract_plays
from starloom.plans.music.inputs import read_events, read_songs
from starloom.session import run_concurrently
from starloom.sources import paths
from starloom.sources.scratch import cached


def build_lake(
    spark: SparkSession,
    logs: str,
    songs: str,
    output: str,
    folders_per_artist: bool = False,
) -> None:
    """Build four dimensions and a fact table from JSON events and songs, joined on title only.

    Nothing is written if any of the five table directories exists under ``output``. Songs are
    partitioned by year; ``folders_per_artist`` also partitions by artist, creating many small files.
    """
    partition_columns = {
        "songplays": ["year", "month"],
        "songs": ["year", "artist_id"] if folders_per_artist else ["year"],
        "artists": [],
        "users": [],
        "time": ["year", "month"],
    }
    existing_tables = [
        name
        for name in partition_columns
        if paths.glob_paths(spark, paths.join(output, name))
    ]
    if existing_tables:
        raise FileExistsError(f"{output} already holds {', '.join(existing_tables)}")

    def write_table(name: str, df: DataFrame) -> None:
        if partition_columns[name]:
            df = df.hint("rebalance", *partition_columns[name])
        df.write.partitionBy(*partition_columns[name]).parquet(paths.join(output, name))

    with (
        cached(extract_plays(read_events(spark, logs))) as plays,
        cached(read_songs(spark, songs)) as song_catalog,
    ):
        start_time_utc = to_utc_timestamp_ntz(col("start_time"))
        songplays = matched_plays(plays, song_catalog, "title")
        tables = {
            "songplays": songplays.withColumns(
                {"month": month(start_time_utc), "year": year(start_time_utc)}
            ),
            "songs": dimensions.distinct_songs(song_catalog),
            "artists": dimensions.distinct_artists(song_catalog),
            "users": dimensions.distinct_users(plays),
            "time": dimensions.distinct_times(
                plays, {"weekday": WeekdayNumbering.SUNDAY_IS_1}
            ),
        }
        run_concurrently(
            spark, *[partial(write_table, name, df) for name, df in tables.items()]
        )


def read_lake_plays(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read the lake's songplays fact table. Filters on ``year`` and ``month`` prune partitions."""
    schema = f"{SONGPLAYS.columns}, year INT, month INT"
    start_time, *other_columns = SONGPLAYS.column_names
    songplays = spark.read.schema(schema).parquet(paths.join(lake_path, SONGPLAYS.name))
    return songplays.select(start_time, "month", "year", *other_columns)
