"""The denormalized title table, which serves most title queries without joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    substring,
    when,
)

from starloom.functions.numbers import parse_fraction, parse_integer
from starloom.functions.text import split_on_commas, piece_count
from starloom.plans.titles.inputs import TitleSources
from starloom.sources.tables import TableSpec

TITLE_DETAILS = TableSpec(
    "title_details",
    """
    title_key STRING, primary_title STRING, original_title STRING, title_type STRING,
    directors STRING, writers STRING, genres STRING, has_directors BOOLEAN, has_writers BOOLEAN,
    has_ended BOOLEAN, num_of_genres INT, release_year INT, end_year INT, average_rating FLOAT,
    num_votes INT, runtime_minutes INT, num_directors INT, num_writers INT
    """,
    key=("title_key",),
)

CREW_ROLES = ("directors", "writers")

# Truncation limits for title text and for the list of names per crew role.
_MAX_TITLE_LENGTH = 200
_MAX_CREW_NAMES = 5


def build_title_features(titles_df: DataFrame) -> DataFrame:
    """Parse each title's numeric columns and derive its row-level flags and counts."""
    return titles_df.select(
        col("tconst").alias("title_key"),
        substring("primarytitle", 1, _MAX_TITLE_LENGTH).alias("primary_title"),
        substring("originaltitle", 1, _MAX_TITLE_LENGTH).alias("original_title"),
        col("titletype").alias("title_type"),
        "genres",
        (col("titletype") == "tvEpisode").alias("is_tv_episode"),
        (col("isadult") == "1").alias("is_adult"),
        col("endyear").isNotNull().alias("has_ended"),
        piece_count(col("genres")).alias("num_of_genres"),
        parse_integer(col("startyear")).alias("release_year"),
        parse_integer(col("endyear")).alias("end_year"),
        parse_integer(col("runtimeminutes")).alias("runtime_minutes"),
    )


def build_crew_features(crew_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Compute ``has_<role>``, ``num_<role>``, ``known_<role>`` and the names for each crew row.

    Column ``<role>`` holds the first five resolved names in credit order. It is empty if no ID
    resolves, and null if none is listed. Each group's size is bounded by the title's input row.
    """
    credits_df = crew_df.unpivot("tconst", list(CREW_ROLES), "role", "ids").select(
        col("tconst").alias("title_key"),
        "role",
        posexplode_outer(split_on_commas(col("ids"))).alias("place", "nconst"),
    )

    def build_role_aggregates(role: str) -> list[Column]:
        is_listed = (col("role") == role) & col("place").isNotNull()
        is_resolved = is_listed & col("primaryname").isNotNull()
        resolved_credits = collect_list(
            when(is_resolved, struct("place", "primaryname"))
        )
        top_names = F.slice(sort_array(resolved_credits), 1, _MAX_CREW_NAMES)[
            "primaryname"
        ]
        listed_count = count_if(is_listed).cast("int")
        return [
            (listed_count > 0).alias(f"has_{role}"),
            listed_count.alias(f"num_{role}"),
            array_size(resolved_credits).alias(f"known_{role}"),
            when(listed_count > 0, array_join(top_names, ", ")).alias(role),
        ]

    return (
        credits_df.join(names_df, "nconst", "left")
        .groupBy("title_key")
        .agg(*[column for role in CREW_ROLES for column in build_role_aggregates(role)])
    )


def resolve_crew_lists(crew_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return one row per crew list: ``listed`` and ``resolved`` ID counts and the leading names."""
    role_structs = [
        struct(
            lit(role).alias("crew_role"),
            col(f"num_{role}").alias("listed"),
            col(f"known_{role}").alias("resolved"),
            col(role).alias("names"),
        )
        for role in CREW_ROLES
    ]
    roles_df = build_crew_features(crew_df, names_df).select(
        "title_key", inline(array(*role_structs))
    )
    return roles_df.filter(col("listed") > 0)


def title_details(sources: TitleSources) -> DataFrame:
    """Build one :data:`TITLE_DETAILS` row per title, with nulls for a missing crew or rating."""
    ratings_df = sources.ratings.select(
        col("tconst").alias("title_key"),
        parse_fraction(col("averagerating"), "float").alias("average_rating"),
        parse_integer(col("numvotes")).alias("num_votes"),
    )
    return (
        build_title_features(sources.titles)
        .join(ratings_df, "title_key", "left")
        .join(build_crew_features(sources.crew, sources.names), "title_key", "left")
        .select(*TITLE_DETAILS.column_names)
    )
