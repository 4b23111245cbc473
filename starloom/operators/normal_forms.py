"""Normalize a flat table to third normal form. Joining the results reconstructs the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from starloom.functions.nulls import not_null
from starloom.operators.ordering import with_row_number


def unnest(df: DataFrame, array_column: str, item_column: str) -> DataFrame:
    """Explode an array into one row per element with its 1-based ``position`` (1NF)."""
    exploded_df = df.select(
        "*", posexplode(array_column).alias("position", item_column)
    )
    return exploded_df.drop(array_column).withColumn("position", col("position") + 1)


def split_items(
    df: DataFrame, key: str, array_column: str, item_column: str, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a header table without the array and a table of its items (2NF).

    Item IDs start at 1 and are ordered by ``key``, then by array position.
    """
    exploded_df = unnest(df.select(key, array_column), array_column, item_column)
    items_df = with_row_number(exploded_df, id_column, [key, "position"])
    return df.drop(array_column), items_df.select(id_column, key, item_column)


def extract_lookup(
    df: DataFrame, key: str, column: str, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Replace ``column`` with a surrogate key and return the result and its lookup table (3NF).

    Non-null values get IDs starting at 1, ordered by the smallest ``key`` for each value.
    """
    values_df = (
        df.filter(not_null(column)).groupBy(column).agg(F.min(key).alias("_first_key"))
    )
    lookup_df = with_row_number(values_df, id_column, ["_first_key", column]).select(
        id_column, column
    )
    return df.join(lookup_df, column, "left").drop(column), lookup_df
