"""Schema inference for delimited files without a declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, when

from starloom.operators.profiling import summarize_columns
from starloom.sources.delimited import CSV, Dialect, read_delimited

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\z"
)

# Candidate types as (kind, Spark type, regex). The numeric and temporal lists are each ordered
# from narrowest to widest, so a later type accepts every value of an earlier one.
_NUMBER_TYPES = [
    ("integer", "bigint", _INTEGER_PATTERN),
    ("integer", "decimal(38,0)", _INTEGER_PATTERN),
    ("number", "double", _NUMBER_PATTERN),
]
_TIME_TYPES = [
    ("time", "date", _DATE_PATTERN),
    ("time", "timestamp_ntz", _TIMESTAMP_PATTERN),
]
_CELL_TYPES = _NUMBER_TYPES + _TIME_TYPES


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the type of each string column from all its non-null values in a single scan.

    Returns one row per column: ``column_name``, 1-based ``position``, ``kind`` (integer, number,
    time or text), the narrowest ``data_type`` that fits every value, and the non-null count
    ``filled_cells``. Columns with no values default to text.
    """
    positions = {name: position for position, name in enumerate(df.columns, start=1)}
    ranks_df = df.select(
        [_type_rank(col(f"`{name}`")).alias(name) for name in positions]
    )
    summary_df = summarize_columns(
        ranks_df,
        lambda rank, field: {
            "position": lit(positions[field.name]),
            "lowest": F.min(rank),
            "highest": F.max(rank),
            "filled_cells": count(rank),
        },
    )
    same_type_family = (col("highest") < len(_NUMBER_TYPES)) | (
        col("lowest") >= len(_NUMBER_TYPES)
    )
    rank = when(same_type_family, col("highest"))
    kinds, data_types, _ = map(list, zip(*_CELL_TYPES))
    return summary_df.select(
        "column_name",
        "position",
        coalesce(get(lit(kinds), rank), lit("text")).alias("kind"),
        coalesce(get(lit(data_types), rank), lit("string")).alias("data_type"),
        "filled_cells",
    )


def read_with_inferred_schema(
    spark: SparkSession, location: str, dialect: Dialect = CSV, as_text: bool = False
) -> DataFrame:
    """Read delimited files using header names and the types from :func:`infer_column_types`.

    ``as_text`` skips the inference pass and leaves every column as a string.
    """
    raw_df = read_delimited(spark, location, dialect=dialect)
    if as_text:
        return raw_df
    column_types = infer_column_types(raw_df).collect()
    return raw_df.withColumns(
        {
            row.column_name: col(f"`{row.column_name}`").cast(row.data_type)
            for row in column_types
        }
    )


def _type_rank(value: Column) -> Column:
    """Return the first matching type's index, ``len(_CELL_TYPES)`` for text, or null for null."""
    rank = when(value.isNull(), lit(None).cast("int"))
    for index, (_, data_type, pattern) in enumerate(_CELL_TYPES):
        rank = rank.when(
            value.rlike(pattern) & value.try_cast(data_type).isNotNull(), index
        )
    return rank.otherwise(len(_CELL_TYPES))
