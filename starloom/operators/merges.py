"""Keyed writes to Parquet tables: insert-or-ignore and column-level upserts.

The key comes from the table spec, and rows with a null key column are skipped. DataFrames have
no arrival order, so "first" and "last" are determined by explicit ``order_by`` columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from starloom.functions.nulls import not_null
from starloom.sources.warehouse import Table


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, preserving any null values in it."""
    return _deduplicate_by_key(df, key, order_by, min_by)


def get_last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, preserving any null values in it."""
    return _deduplicate_by_key(df, key, order_by, max_by)


def insert_ignore(table: Table, batch: DataFrame, order_by: Sequence[str] = ()) -> None:
    """Append the first row for each key that is not already in the table.

    Existing rows are never rewritten, and retrying after an interruption inserts only the missing
    rows. Omit ``order_by`` if all rows with the same key are identical.
    """
    key = _get_key_columns(table)
    incoming_df = batch.filter(not_null(*key))
    incoming_df = (
        get_first_per_key(incoming_df, key, order_by)
        if order_by
        else incoming_df.dropDuplicates(key)
    )
    table.append(incoming_df.join(table.stored_keys(), key, "left_anti"))


def insert_new_rows(table: Table, batch: DataFrame) -> None:
    """Append distinct rows that are not already in a keyless table, treating nulls as equal."""
    table.append(table.spec.conform(batch).distinct().subtract(table.read_unbucketed()))


def upsert_columns(
    table: Table, batch: DataFrame, order_by: Sequence[str], update: Sequence[str]
) -> None:
    """Upsert a batch, keeping each key's last value for ``update`` columns and first for the rest.

    Nulls are kept like any other value. The table must be ``swapped`` and declare ``first_seen``
    and ``last_seen`` as structs of the ``order_by`` columns. These make the merge idempotent and
    independent of batch boundaries and arrival order.
    """
    key = _get_key_columns(table)
    sort_key = struct(*order_by)
    incoming_df = batch.filter(not_null(*key)).withColumns(
        {"first_seen": sort_key, "last_seen": sort_key}
    )
    update_columns = [*update, "last_seen"]
    preserved_columns = [
        name for name in table.spec.column_names if name not in key + update_columns
    ]
    merged_df = (
        table.read_unbucketed()
        .unionByName(table.spec.conform(incoming_df))
        .groupBy(*key)
        .agg(
            min_by(struct(*preserved_columns), "first_seen").alias("_kept"),
            max_by(struct(*update_columns), "last_seen").alias("_updated"),
        )
    )
    table.reload(merged_df.select(*key, "_kept.*", "_updated.*"))


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Keep one row per key, selected by ``agg_func``.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key]
    deduplicated_df = df.groupBy(*key).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(*key, "_row.*").select(*df.columns)


def _get_key_columns(table: Table) -> list[str]:
    if not table.spec.key:
        raise ValueError(f"Table {table.name} declares no key")
    return list(table.spec.key)
