"""Column profiling: one row of statistics per column, computed in a single scan."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructField

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14


def summarize_columns(
    df: DataFrame,
    build_aggregates: Callable[[Column, StructField], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with ``column_name`` and the ``build_aggregates`` results."""
    summaries = []
    for field in df.schema:
        aggregates = build_aggregates(col(f"`{field.name}`"), field)
        agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        summaries.append(struct(lit(field.name).alias("column_name"), *agg_columns))
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def count_missing(df: DataFrame) -> DataFrame:
    """Count nulls and empty strings separately for each column."""

    def build_aggregates(column: Column, field: StructField) -> dict[str, Column]:
        is_empty = (
            column == "" if isinstance(field.dataType, StringType) else lit(False)
        )
        return {
            "row_count": count("*"),
            "null_count": count_if(column.isNull()),
            "empty_count": count_if(is_empty),
        }

    return summarize_columns(df, build_aggregates)


def describe(df: DataFrame) -> DataFrame:
    """Compute non-null counts, mean/stddev/min/max for numbers, and min/max for strings.

    Unlike ``DataFrame.describe``, the statistics keep their types.
    """
    null_double = lit(None).cast("double")
    null_string = lit(None).cast("string")

    def build_aggregates(column: Column, field: StructField) -> dict[str, Column]:
        is_numeric = isinstance(field.dataType, NumericType)
        is_string = isinstance(field.dataType, StringType)
        numeric_value = column.cast("double")
        return {
            "value_count": count(column),
            "mean": avg(numeric_value) if is_numeric else null_double,
            "stddev": stddev_samp(numeric_value) if is_numeric else null_double,
            "min_number": F.min(numeric_value) if is_numeric else null_double,
            "max_number": F.max(numeric_value) if is_numeric else null_double,
            "min_text": F.min(column) if is_string else null_string,
            "max_text": F.max(column) if is_string else null_string,
        }

    return summarize_columns(df, build_aggregates)


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct non-null values per column without shuffling the values."""

    def build_aggregates(column: Column, field: StructField) -> dict[str, Column]:
        # Hash the values first because HLL sketches support few types and skip empty strings.
        sketch = hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), SKETCH_PRECISION
        )
        return {
            "value_count": count(column),
            "distinct_estimate": hll_sketch_estimate(sketch),
        }

    return summarize_columns(df, build_aggregates)
