"""Traffic reports on the ``access_log`` table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starloom.operators.ranking import descending_sort_order, top_k, top_k_per_group
from starloom.plans.weblogs.parsing import ACCESS_LOG, parse_lines
from starloom.sources.tables import read_table


def log_top_values(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("host", "endpoint"),
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` most frequent values of each field, by default host and endpoint."""
    counts_df = (
        _read_valid_requests(spark, data_dir)
        .unpivot([], list(fields), "field", "field_value")
        .groupBy("field", "field_value")
        .agg(count("*").alias("requests"))
    )
    return top_k_per_group(
        counts_df, ["field"], descending_sort_order("requests", "field_value"), k
    )


def log_largest_responses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` largest responses, without deduplicating."""
    sizes_df = (
        _read_valid_requests(spark, data_dir)
        .select("endpoint", "content_size")
        .dropna()
    )
    return top_k(sizes_df, descending_sort_order("content_size", "endpoint"), k)


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, ACCESS_LOG)).filter("is_valid")
