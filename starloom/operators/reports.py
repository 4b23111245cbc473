"""Grouped summaries and helpers to union them into a single report."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit, try_divide


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    """Union reports by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )


def union_labelled_reports(
    reports: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Like :func:`union_reports`, with a leading ``label_column`` naming each row's report."""
    return union_reports(
        df.select(lit(name).alias(label_column), "*") for name, df in reports.items()
    )


def group_facts(df: DataFrame, group_by: str, measure: str) -> DataFrame:
    """Compute ``max_<measure>``, ``min_<measure>`` and unrounded ``average_<measure>`` by group."""
    average = try_divide(F.sum(measure).cast("double"), count(measure))
    return df.groupBy(group_by).agg(
        F.max(measure).alias(f"max_{measure}"),
        F.min(measure).alias(f"min_{measure}"),
        # Clamp the mean so that floating-point rounding cannot push it outside [min, max].
        least(greatest(average, F.min(measure)), F.max(measure)).alias(
            f"average_{measure}"
        ),
    )
