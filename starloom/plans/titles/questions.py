"""Common analytical queries on the denormalized title table."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    posexplode_outer,
    struct,
    translate,
    when,
)

from starloom.functions.text import split_on_commas
from starloom.operators.ranking import count_values, top_k
from starloom.plans.titles.wide_table import TITLE_DETAILS
from starloom.sources import paths
from starloom.sources.warehouse import Warehouse


def title_contains(text: str) -> Column:
    """Check whether ``primary_title`` contains ``text``, ignoring case for ASCII letters."""

    def ascii_lower(value: Column) -> Column:
        return translate(value, ascii_uppercase, ascii_lowercase)

    return ascii_lower(col("primary_title")).contains(ascii_lower(lit(text)))


def search(details_df: DataFrame, text: str) -> DataFrame:
    """Return the titles that contain ``text``, with their runtime and writers."""
    matches_df = details_df.filter(title_contains(text))
    return matches_df.select(
        "title_key", "primary_title", "title_type", "runtime_minutes", "writers"
    )


def search_stored(
    warehouse: Warehouse, text: str, table: str = TITLE_DETAILS.name
) -> DataFrame:
    """Search a warehouse's title details table by title text."""
    return search(warehouse.read(table), text)


def best_rated_movies(
    details_df: DataFrame, genre: str, least_rating: float, k: int
) -> DataFrame:
    """Return a genre's top ``k`` movies rated at least ``least_rating``, breaking ties by votes."""
    in_genre = array_contains(split_on_commas(col("genres")), genre)
    output_columns = ["title_key", "primary_title", "average_rating", "num_votes"]
    candidates_df = (
        _filter_movies(details_df)
        .filter(in_genre & _rated_at_least(least_rating))
        .select(*output_columns)
    )
    return top_k(
        candidates_df, [desc("average_rating"), desc("num_votes"), "title_key"], k
    )


def count_movies_by_year(details_df: DataFrame) -> DataFrame:
    """Count movies per release year; those with a null year form one group."""
    return count_values(_filter_movies(details_df), "release_year", "movies")


def summarize_genres(
    details_df: DataFrame, title_type: str, least_rating: float
) -> DataFrame:
    """Return total and highly rated counts and the top title of a type, per release year and genre.

    A title is counted under each of its genres, but only once in ``year_movies``. The top title has
    the highest rating, with ties broken by most votes, then lowest key.
    """
    rating = col("average_rating")
    votes = col("num_votes").cast("bigint")
    genres = posexplode_outer(array_distinct(split_on_commas(col("genres"))))
    sort_key = when(
        rating.isNotNull(), struct(-rating, votes.isNull(), -votes, "title_key")
    )
    title_struct = struct(
        col("title_key").alias("best_key"),
        col("primary_title").alias("best_title"),
        rating.alias("best_rating"),
    )
    return (
        details_df.filter(col("title_type") == title_type)
        .select("*", genres.alias("place", "genre"))
        .groupBy("release_year", "genre")
        .agg(
            count("*").alias("movies"),
            count_if(_rated_at_least(least_rating)).alias("high_rated"),
            count_if(coalesce("place", lit(0)) == 0).alias("listed_first"),
            min_by(title_struct, sort_key).alias("best"),
        )
        .withColumn(
            "year_movies",
            F.sum("listed_first").over(Window.partitionBy("release_year")),
        )
        .select(
            "release_year", "genre", "movies", "high_rated", "year_movies", "best.*"
        )
    )


def stored_genre_report(
    spark: SparkSession,
    folder: str,
    title_type: str = "movie",
    least_rating: float = 8.0,
) -> DataFrame:
    """Summarize the title details in a warehouse or build directory by year and genre."""
    return summarize_genres(
        _read_title_details(spark, folder), title_type, least_rating
    )


def stored_best_rated(
    spark: SparkSession,
    folder: str,
    genre: str,
    least_rating: float = 8.0,
    k: int = 100,
) -> DataFrame:
    """List a genre's top-rated movies from the title details in a warehouse or build directory."""
    return best_rated_movies(_read_title_details(spark, folder), genre, least_rating, k)


def stored_movies_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count movies per year from the title details in a warehouse or build directory."""
    return count_movies_by_year(_read_title_details(spark, folder))


def _read_title_details(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TITLE_DETAILS.schema).parquet(
        paths.join(folder, TITLE_DETAILS.name)
    )


def _rated_at_least(rating: float) -> Column:
    """Compare ratings as floats, since a stored 8.2 widened to double is slightly below 8.2."""
    return col("average_rating") >= lit(rating).cast("float")


def _filter_movies(details_df: DataFrame) -> DataFrame:
    return details_df.filter(col("title_type") == "movie")
