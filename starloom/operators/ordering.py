"""Row numbers and running totals that avoid processing a whole table or hot key in one task.

Rows are sorted into range partitions, one per task. Each partition is numbered or summed
independently, then offset by the row count or total of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from starloom.operators.skew import find_hot_keys
from starloom.sources.scratch import materialize

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str] = (),
    start: int = 1,
) -> DataFrame:
    """Add a bigint column of consecutive row numbers beginning at ``start``.

    ``order_by`` accepts column names or sort expressions such as ``F.desc("ts")``. Numbering is
    deterministic if it uniquely identifies each row. If omitted, the order is unspecified and the
    rows are not shuffled.
    """
    partitioned_df = _sort_into_partitions(df, order_by)
    partition_counts = dict(partitioned_df.groupBy("_slice").count().collect())
    sizes = [
        partition_counts.get(index, 0)
        for index in range(max(partition_counts, default=0))
    ]
    partition_offsets = lit(list(accumulate(sizes, initial=start)))
    row_number = get(partition_offsets, "_slice") + col("_place")
    return partitioned_df.withColumn(output_column, row_number).drop("_slice", "_place")


def with_running_totals(
    df: DataFrame,
    value: Column,
    *,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
    tie_breakers: Sequence[str] = (),
    by_row: str | None = None,
    by_range: str | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add running totals of an integer ``value`` within each group, treating null as 0.

    Non-skewed groups use a regular window. Only hot keys are split across partitions.

    Args:
        by_row: Output column for the sum through the current row (a ``ROWS`` frame). Ties in
            ``order_by`` are broken by ``tie_breakers``, and duplicates are added one at a time.
        by_range: Output column for the sum that also includes all rows tied with the current row
            on ``order_by`` (a ``RANGE`` frame).
        hot: Precomputed result of :func:`find_hot_keys`, for when hot keys are cheaper to find in
            the source table of ``df``.
    """
    order = [desc(name) if descending else asc(name) for name in order_by]
    full_order = [*order, *tie_breakers]
    df = df.withColumn("_value", coalesce(value.cast("bigint"), lit(0)))
    partition_defaults = {"_slice": lit(0), "_before": lit(0), "_tied_after": lit(0)}

    if hot is None:
        hot = find_hot_keys(df, partition_by)
    if hot.isEmpty():
        df = df.withColumns(partition_defaults)
    else:
        hot = broadcast(hot.select(struct(*partition_by).alias("_group")))
        is_hot_key = struct(*partition_by) == col("_group")
        partitioned_df = _sort_into_partitions(
            df.join(hot, is_hot_key, "left_semi"), [*partition_by, *full_order]
        )
        skewed_df = _add_partition_offsets(
            partitioned_df, partitioned_df, partition_by, asc("_slice"), "_before"
        )
        if by_range:
            peer_columns = [*partition_by, *order_by]
            skewed_df = _add_partition_offsets(
                skewed_df, partitioned_df, peer_columns, desc("_slice"), "_tied_after"
            )
        non_skewed_df = df.join(hot, is_hot_key, "left_anti").withColumns(
            partition_defaults
        )
        df = non_skewed_df.unionByName(
            skewed_df.drop("_place"), allowMissingColumns=True
        )

    window = Window.partitionBy(*partition_by, "_slice")
    if by_row:
        running_window = window.orderBy(*full_order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        df = df.withColumn(
            by_row, col("_before") + F.sum("_value").over(running_window)
        )
    if by_range:
        local_sum = F.sum("_value").over(window.orderBy(*order))
        df = df.withColumn(by_range, col("_before") + local_sum + col("_tied_after"))
    return df.drop("_value", *partition_defaults)


def split_into_range_batches(
    df: DataFrame, column: str, max_batches: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``max_batches`` ascending ranges of ``column``.

    Boundaries come from a fixed-size sample, so that batches have similar numbers of distinct
    values. Nulls go in the first batch.
    """
    values_df = df.select(column).dropna().distinct()
    sample = sorted(
        row[0] for row in values_df.orderBy(xxhash64(column)).take(100 * max_batches)
    )
    boundaries = (
        sorted({sample[len(sample) * i // max_batches] for i in range(1, max_batches)})
        if sample
        else []
    )
    batches, remaining_df = [], df
    for boundary in boundaries:
        batches.append(
            remaining_df.filter(col(column).isNull() | (col(column) < boundary))
        )
        remaining_df = df.filter(col(column) >= boundary)
    return [*batches, remaining_df]


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows and add their 0-based partition ID (``_slice``) and offset in it (``_place``).

    The input partition ID is the final sort key, so even identical rows can span partitions.
    The result is materialized because Spark resamples range boundaries on every evaluation.
    """
    if order_by:
        df = df.withColumn("_origin", spark_partition_id())
        df = df.orderBy(*order_by, "_origin").drop("_origin")
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return materialize(
        df.withColumns({"_slice": spark_partition_id(), "_place": row_offset})
    )


def _add_partition_offsets(
    df: DataFrame,
    partitioned_df: DataFrame,
    group_by: Sequence[str],
    partition_order: Column,
    output_column: str,
) -> DataFrame:
    """Add the total of each row's group over the preceding partitions in ``partition_order``.

    A group can span partitions only if it contains the first row of one, so both broadcasts are
    bounded by two rows per partition.
    """
    group_key = struct(*group_by).alias("_group")
    boundary_groups_df = partitioned_df.filter(col("_place") == 0).select(group_key)
    running_window = Window.partitionBy("_group").orderBy(partition_order)
    offsets_df = (
        partitioned_df.select(group_key, "_slice", "_value")
        .join(broadcast(boundary_groups_df), "_group", "left_semi")
        .groupBy("_group", "_slice")
        .agg(F.sum("_value").alias("_own"))
        .select(
            "_group",
            "_slice",
            (F.sum("_own").over(running_window) - col("_own")).alias(output_column),
        )
    )
    joined_df = df.select("*", group_key).join(
        broadcast(offsets_df), ["_group", "_slice"], "left"
    )
    return joined_df.drop("_group").fillna(0, output_column)
