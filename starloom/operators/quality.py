"""Table-level data quality checks.

Each check returns a report with a ``passed`` column instead of raising, so one run surfaces
every failure. Pass a report to :func:`enforce_checks` to raise on failed checks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from starloom.functions import nulls
from starloom.operators.reports import union_labelled_reports


class DataQualityError(ValueError):
    """Raised when enforced data quality checks fail."""

    def __init__(self, failures: Sequence[str]):
        super().__init__("Failed checks: " + "; ".join(failures))


def enforce_checks(report_df: DataFrame) -> DataFrame:
    """Return the report, or raise :class:`DataQualityError` listing failed checks and counts."""
    failures = [
        ", ".join(f"{name}={value}" for name, value in check.asDict().items())
        for check in report_df.filter(~col("passed")).drop("passed").collect()
    ]
    if failures:
        raise DataQualityError(failures)
    return report_df


def check_has_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each table's row count; empty tables fail the check."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_labelled_reports(counts, "table_name").withColumn(
        "passed", col("row_count") > 0
    )


def require_rows(tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`DataQualityError` if any table is empty.

    Unlike :func:`check_has_rows`, this reads one row per table instead of scanning every file.
    """
    failures = [
        f"table_name={name}, row_count=0" for name, df in tables.items() if df.isEmpty()
    ]
    if failures:
        raise DataQualityError(failures)


def check_columns(
    df: DataFrame, not_null: Sequence[str] = (), non_negative: Sequence[str] = ()
) -> DataFrame:
    """Check in one scan that ``df`` has rows and meets the not-null and non-negative rules."""
    checks = [("has_rows", "*", count("*"))]
    checks += [("not_null", name, count_if(col(name).isNull())) for name in not_null]
    checks += [("non_negative", name, count_if(col(name) < 0)) for name in non_negative]
    results = [
        struct(
            lit(check_name).alias("check_name"),
            lit(column).alias("column_name"),
            observed.alias("observed"),
            (observed > 0 if check_name == "has_rows" else observed == 0).alias(
                "passed"
            ),
        )
        for check_name, column, observed in checks
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def check_unique_key(check_name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Check that a candidate primary key is non-null and unique."""
    key_not_null = nulls.not_null(*key)
    return (
        df.groupBy(*key)
        .agg(count("*").alias("_rows"))
        .agg(
            lit(check_name).alias("check_name"),
            _count_rows_where(lit(True)).alias("row_count"),
            _count_rows_where(~key_not_null).alias("null_key_rows"),
            count_if(key_not_null).alias("distinct_keys"),
            count_if(key_not_null & (col("_rows") > 1)).alias("repeated_keys"),
        )
        .withColumn("passed", col("distinct_keys") == col("row_count"))
    )


def check_foreign_key(
    check_name: str,
    child_df: DataFrame,
    parent_df: DataFrame,
    key_mapping: Mapping[str, str],
) -> DataFrame:
    """Count orphaned child rows, whose non-null foreign key has no matching parent row.

    ``key_mapping`` maps child columns to parent columns. Both sides are reduced to distinct keys
    before the join, so a hot key contributes only one row.
    """
    key = list(key_mapping)
    child_keys_df = (
        child_df.filter(nulls.not_null(*key))
        .groupBy(*key)
        .agg(count("*").alias("_rows"))
    )
    parent_keys_df = parent_df.select(*key_mapping.values()).toDF(*key).distinct()
    is_orphan = col("_known").isNull()
    return (
        child_keys_df.join(parent_keys_df.withColumn("_known", lit(True)), key, "left")
        .agg(
            lit(check_name).alias("check_name"),
            _count_rows_where(lit(True)).alias("checked"),
            _count_rows_where(is_orphan).alias("orphans"),
            count_if(is_orphan).alias("orphan_keys"),
        )
        .withColumn("passed", col("orphans") == 0)
    )


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("_rows"))), lit(0))
