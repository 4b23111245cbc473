"""Title reports and loads over the Parquet tables in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.numbers import parse_integer
from starloom.functions.text import split_on_commas
from starloom.operators.normal_forms import extract_lookup, split_items, unnest
from starloom.plans.titles import loads, questions
from starloom.plans.titles.inputs import TITLE_BASICS, TitleSources, read_title_source
from starloom.plans.titles.wide_table import (
    resolve_crew_lists,
    build_title_features,
    title_details,
)
from starloom.session import run_concurrently
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.tables import read_table
from starloom.sources.warehouse import Warehouse


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flags and counts for each title, including two flags not in the wide table."""
    return build_title_features(
        read_title_source(spark, data_dir, TITLE_BASICS)
    ).select(
        "title_key",
        "is_tv_episode",
        "is_adult",
        "num_of_genres",
        "has_ended",
        "release_year",
    )


def title_crew_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each crew list to names in credit order, with listed and resolved ID counts."""
    sources = TitleSources.from_parquet(spark, data_dir)
    return resolve_crew_lists(sources.crew, sources.names)


def title_search(
    spark: SparkSession, data_dir: str, text: str = "drumel thavir"
) -> DataFrame:
    """Return the runtime and writers of titles containing ``text``."""
    sources = TitleSources.from_parquet(spark, data_dir)
    matches = build_title_features(sources.titles).filter(
        questions.title_contains(text)
    )
    return questions.search(
        title_details(sources.only(matches.select("title_key"))), text
    )


def title_stored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table, then report movie counts and the top-rated movie by year and genre."""
    output_dir = create_scratch_folder(spark)
    loads.write_wide_table(TitleSources.from_parquet(spark, data_dir), output_dir)
    return questions.stored_genre_report(spark, output_dir)


def top_rated_thrillers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 thriller movies rated 8 or higher."""
    return questions.best_rated_movies(_details(spark, data_dir), "Thriller", 8.0, 100)


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies released in each year."""
    # Read raw values to allow predicate pushdown; null markers aren't "movie" or a valid year.
    titles = read_table(spark, data_dir, TITLE_BASICS)
    return questions.count_movies_by_year(build_title_features(titles))


def title_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table, load it into a temporary warehouse and return the quality report."""
    sources = TitleSources.from_parquet(spark, data_dir)
    table_path = loads.write_wide_table(sources, create_scratch_folder(spark))
    return loads.load_wide_table(Warehouse.temporary(spark), table_path)


def title_daily_append(
    spark: SparkSession, data_dir: str, cutoff_year: int = 2015
) -> DataFrame:
    """Backfill older titles, load all titles twice, and return each title's load number."""
    warehouse = Warehouse.temporary(spark)
    sources = TitleSources.from_parquet(spark, data_dir)
    backfill = sources.titles.filter(parse_integer(col("startyear")) < cutoff_year)
    for number, batch in enumerate(
        [replace(sources, titles=backfill), sources, sources], start=1
    ):
        loads.append_new_titles(warehouse, batch, number)
    loaded_titles = warehouse.read(loads.DAILY_TITLES.name)
    return loaded_titles.select(
        "title_key", "primary_title", "release_year", "load_number"
    )


def normalize_1nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles in first normal form: one row per title and genre."""
    genres = unnest(_flat_titles(spark, data_dir), "genres", "genre")
    return genres.select(
        "title_key", "position", "genre", "primary_title", "title_type"
    )


def normalize_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the titles as header, genre and type tables with surrogate keys, then rejoin them."""
    warehouse = Warehouse.temporary(spark)
    titles = _flat_titles(spark, data_dir)
    headers, items = split_items(titles, "title_key", "genres", "genre", "item_id")
    headers, types = extract_lookup(headers, "title_key", "title_type", "type_id")
    stored_headers, stored_types, stored_items = run_concurrently(
        spark,
        lambda: warehouse.replace("title_headers", headers),
        lambda: warehouse.replace("title_types", types),
        lambda: warehouse.replace("title_genres", items),
    )
    return (
        stored_headers.join(stored_types, "type_id", "left")
        .join(stored_items, "title_key", "left")
        .select(
            "title_key", "item_id", "primary_title", "type_id", "title_type", "genre"
        )
    )


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_details(TitleSources.from_parquet(spark, data_dir))


def _flat_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_title_source(spark, data_dir, TITLE_BASICS).select(
        col("tconst").alias("title_key"),
        col("primarytitle").alias("primary_title"),
        col("titletype").alias("title_type"),
        split_on_commas(col("genres")).alias("genres"),
    )
