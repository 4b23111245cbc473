"""Top-k reports. Each task computes its local top k, so only those rows are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    row_number,
)


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a leading 1-based ``position`` column."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group, with the group columns and ``position`` first."""
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    other_columns = [name for name in df.columns if name not in group_by]
    return df.select(*group_by, position.alias("position"), *other_columns).filter(
        col("position") <= k
    )


def descending_sort_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order of ``measure`` descending, then ``tie_breakers`` ascending, nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, tie_breakers)]


def count_values(df: DataFrame, column: str, count_column: str) -> DataFrame:
    """Count the occurrences of each value in a column, including null."""
    return df.groupBy(column).agg(count("*").alias(count_column))


def top_k_by_frequency(
    df: DataFrame, column: str, count_column: str, k: int
) -> DataFrame:
    """Return the ``k`` most frequent values of a column, with their counts in ``count_column``."""
    return top_k(
        count_values(df, column, count_column),
        descending_sort_order(count_column, column),
        k,
    )
