"""Co-locate related rows while keeping each group small enough for a single task."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.session import using_settings
from starloom.sources.scratch import materialize


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its shuffle files."""
    cleanup_settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with using_settings(df.sparkSession, cleanup_settings):
        return materialize(df)


def partition_bounded_groups(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    refine: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Partition and sort rows by ``keys``, first splitting groups larger than ``max_rows``.

    ``refine(oversized_df, depth)`` assigns finer-grained keys to the rows of those groups, with
    ``depth`` starting at 1. It must keep related rows together and eventually bring every group
    within the limit.
    """
    bounded_dfs = []
    while True:
        group_sizes = df.groupBy(*keys).count()
        oversized_keys = store(
            group_sizes.filter(col("count") > max_rows).select(*keys)
        )
        if oversized_keys.isEmpty():
            combined_df = reduce(DataFrame.unionByName, bounded_dfs, df)
            return combined_df.repartition(*keys).sortWithinPartitions(*keys)
        bounded_dfs.append(df.join(oversized_keys, list(keys), "left_anti"))
        df = store(
            refine(df.join(oversized_keys, list(keys), "left_semi"), len(bounded_dfs))
        )
