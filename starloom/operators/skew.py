"""Detect and mitigate data skew caused by hot keys.

Aggregations need no special handling because Spark partially aggregates before the shuffle. Joins
rely on adaptive query execution (AQE) to split hot keys across tasks;
:func:`repartition_for_skew_join` and :func:`pad_unmatched_parents` rewrite the two kinds of join
that AQE cannot split. Spark never splits windows or bucketed scans, so callers use
:func:`find_hot_keys` and process those keys separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def find_hot_keys(
    df: DataFrame, key: Sequence[str], shares: int | None = None
) -> DataFrame:
    """Find the keys that each account for more than ``1 / shares`` of all rows.

    ``shares`` defaults to the number of shuffle partitions. There are fewer than ``shares`` such
    keys regardless of table size, so the result is safe to broadcast.
    """
    spark = df.sparkSession
    shares = shares or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts_df = df.groupBy(*key).agg(count("*").alias("_rows"))
    hot_keys_df = counts_df.filter(
        col("_rows") * shares > counts_df.agg(F.sum("_rows")).scalar()
    ).select(*key)
    return spark.createDataFrame(hot_keys_df.toArrow(), hot_keys_df.schema)


def repartition_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it to data that may be skewed on that key.

    Otherwise the join reuses the aggregate's partitioning, and AQE splits a hot key only if both
    sides come directly from a shuffle.
    """
    return aggregated_df.hint("rebalance")


def pad_unmatched_parents(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Add a null-padded child row for each unmatched parent. Parent keys must be unique.

    An inner join of the parents with the result is equivalent to a left join with the children,
    but AQE can split a key that is skewed on the child side only in the inner join.
    """
    child_keys_df = child_df.select(key).distinct()
    unmatched_df = parent_df.select(key).join(child_keys_df, key, "left_anti")
    return child_df.unionByName(unmatched_df, allowMissingColumns=True)
