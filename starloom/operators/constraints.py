"""Row-level validation of ``NOT NULL``, ``VARCHAR(n)`` and ``DECIMAL(p,s)`` constraints.

Parquet enforces none of these. Instead of failing a whole load on one invalid row, jobs
quarantine such rows along with their rejection reasons.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, length, when
from pyspark.sql.types import (
    CharType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from starloom.functions.text import is_filled
from starloom.session import run_concurrently
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Table


def with_rejection_reasons(
    df: DataFrame, spec: TableSpec, empty_is_missing: bool = False
) -> DataFrame:
    """Add a ``reasons`` column with each row's sorted, comma-separated constraint violations.

    Each reason is ``missing:<column>``, ``too_long:<column>`` or ``out_of_range:<column>``.
    Valid rows get an empty string.
    """
    violations = {}
    for field in spec.declared:
        value = col(field.name)
        if not field.nullable:
            is_string = isinstance(spec.schema[field.name].dataType, StringType)
            is_present = (
                is_filled(value)
                if is_string and empty_is_missing
                else value.isNotNull()
            )
            violations[f"missing:{field.name}"] = ~is_present
        if isinstance(field.dataType, (CharType, VarcharType)):
            violations[f"too_long:{field.name}"] = length(value) > field.dataType.length
        if isinstance(field.dataType, DecimalType):
            in_range = value.try_cast(field.dataType).isNotNull()
            violations[f"out_of_range:{field.name}"] = value.isNotNull() & ~in_range
    reasons = [when(violations[reason], reason) for reason in sorted(violations)]
    return df.withColumn("reasons", concat_ws(",", *reasons))


def split_rejected(
    df: DataFrame, spec: TableSpec, empty_is_missing: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and rejected rows, the latter with a ``reasons`` column."""
    validated_df = with_rejection_reasons(df, spec, empty_is_missing)
    is_valid = col("reasons") == ""
    return validated_df.filter(is_valid).drop("reasons"), validated_df.filter(~is_valid)


def widen_decimal_schema(spec: TableSpec) -> StructType:
    """Return the table's schema with decimals widened to hold out-of-range values."""
    return StructType(
        [
            (
                StructField(field.name, DecimalType(38, field.dataType.scale))
                if isinstance(field.dataType, DecimalType)
                else field
            )
            for field in spec.schema
        ]
    )


def rejects_of(spec: TableSpec) -> TableSpec:
    """Build the spec for ``<table>_rejected``, which stores full rejected rows with reasons."""
    columns = f"{widen_decimal_schema(spec).toDDL()}, reasons STRING"
    return TableSpec(f"{spec.name}_rejected", columns, partition_by=spec.partition_by)


def validate_and_reload(
    table: Table, df: DataFrame, empty_is_missing: bool = False
) -> Table:
    """Overwrite a table with the valid rows, quarantine the rest and return the rejects table.

    ``df`` is evaluated twice, so cache it if it is expensive to compute.
    """
    valid_df, rejected_df = split_rejected(df, table.spec, empty_is_missing)
    rejects_table = table.warehouse.create(rejects_of(table.spec))
    run_concurrently(
        table.spark,
        lambda: table.reload(valid_df),
        lambda: rejects_table.reload(rejected_df),
    )
    return rejects_table
