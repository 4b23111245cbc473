"""Read nested posts and flatten their fields."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col
from pyspark.sql.types import ArrayType

from starloom.sources.json_lines import read_json_tree
from starloom.sources.tables import TableSpec

# For annotated titles, ``pos`` holds each token's part-of-speech tag and punctuation-stripped word.
FORUM_POSTS = TableSpec(
    "forum_posts",
    """
    post_id BIGINT,
    data STRUCT<title STRING, author STRING, score BIGINT, created_utc BIGINT>,
    pos ARRAY<STRUCT<result STRING, metadata STRUCT<word STRING>>>
    """,
)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the JSON post files under ``path``."""
    return read_json_tree(spark, path, FORUM_POSTS.schema)


def flatten(df: DataFrame, field_paths: Mapping[str, str]) -> DataFrame:
    """Select one top-level column per dotted field path, such as ``data.title``.

    Array results are joined into a space-separated string, preserving order and skipping nulls.
    """
    selected_df = df.select(
        [col(path).alias(name) for name, path in field_paths.items()]
    )
    array_columns = [
        field.name
        for field in selected_df.schema
        if isinstance(field.dataType, ArrayType)
    ]
    return selected_df.withColumns(
        {
            name: array_join(col(name).cast("array<string>"), " ")
            for name in array_columns
        }
    )
