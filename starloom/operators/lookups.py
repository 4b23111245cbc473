"""Key lookups against dimension tables and dictionaries."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, raise_error, when


def join_role_playing_dimension(
    df: DataFrame, dimension_df: DataFrame, key: str, role: str, required: bool
) -> DataFrame:
    """Join a dimension after renaming all its columns, including ``key``, to ``<role>_<name>``.

    Uses an inner join if the role is ``required`` and a left join otherwise.
    """
    prefixed_df = dimension_df.toDF(
        *[f"{role}_{name}" for name in dimension_df.columns]
    )
    return df.join(prefixed_df, f"{role}_{key}", "inner" if required else "left")


def map_column_values(
    df: DataFrame,
    column: str,
    mapping: Mapping,
    output_column: str,
    strict: bool = False,
) -> DataFrame:
    """Add ``output_column`` by looking up each value of ``column`` in ``mapping``.

    Null or unmapped values produce null, or fail the job if ``strict`` is set. Spark knows the
    mapping's size and broadcasts it only if it is below the broadcast threshold.
    """
    lookup_table = pa.table({"_known": list(mapping), "_entry": list(mapping.values())})
    joined_df = df.join(
        df.sparkSession.createDataFrame(lookup_table),
        col(column) == col("_known"),
        "left",
    )
    mapped_value = col("_entry")
    if strict:
        message = format_string(
            "Unknown %s: '%s'", lit(column), col(column).cast("string")
        )
        mapped_value = when(col("_known").isNull(), raise_error(message)).otherwise(
            mapped_value
        )
    return joined_df.withColumn(output_column, mapped_value).drop("_known", "_entry")
