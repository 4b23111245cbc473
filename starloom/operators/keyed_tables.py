"""Large keyed tables with last-write-wins upserts and lookups by key.

Each batch is deduplicated by key and written to its own partition, so upsert cost depends only on
batch size and existing files are never rewritten. Batches are merged on read. All batches are
bucketed by the first key column, so a lookup reads a single bucket without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.functions.nulls import not_null
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class KeyedTableSpec:
    """Schema, key and record ordering of a keyed table.

    Attributes:
        key: Primary key columns, in the order that lookups supply their values.
        order_by: Stored columns that determine the latest record, so late-arriving data does not
            overwrite newer rows. Ties are resolved in favor of the later batch.
        count_in: Name of a bigint column that holds the total number of writes per key.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    order_by: tuple[str, ...]
    count_in: str | None = None


class KeyedTable:
    """A keyed warehouse table whose current rows are exposed as a SQL view of the same name."""

    def __init__(self, warehouse: Warehouse, spec: KeyedTableSpec):
        self.warehouse, self.spec = warehouse, spec
        self._batches = warehouse.table(
            TableSpec(
                f"{spec.name}__batches",
                f"{spec.columns}, batch_id BIGINT",
                partition_by=("batch_id",),
                bucket_by=spec.key[0],
                sort_by=spec.key,
                swapped=True,
            )
        )

    @classmethod
    def create(cls, warehouse: Warehouse, spec: KeyedTableSpec) -> KeyedTable:
        """Create the table if it does not exist."""
        table = cls(warehouse, spec)
        table._batches.create()
        latest_records_sql = table._winners_sql(table._batches.identifier)
        view = warehouse.identifier(spec.name)
        warehouse.spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {latest_records_sql}")
        return table

    def upsert(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Upsert the latest record per key, replacing the whole row and skipping null keys.

        Each batch is committed atomically. A batch whose ID already exists is skipped, so pass
        ``batch_id`` to make retries idempotent. New IDs must increase; the default is the next
        in sequence.
        """
        existing_ids = self._batch_ids()
        latest_id = max(existing_ids, default=-1)
        batch_id = latest_id + 1 if batch_id is None else batch_id
        if batch_id in existing_ids:
            return
        if batch_id < latest_id:
            raise ValueError(
                f"Batch {batch_id} comes after batch {latest_id} of {self.spec.name}"
            )
        metadata_columns = {"batch_id": lit(batch_id)}
        if self.spec.count_in:
            metadata_columns[self.spec.count_in] = lit(1)
        incoming_df = self._batches.spec.conform(batch.withColumns(metadata_columns))
        latest_df = self._winners(incoming_df.filter(not_null(*self.spec.key)))
        partition_df = latest_df.withColumn("batch_id", lit(batch_id))
        self._batches.replace_partitions(partition_df, [batch_id])

    def compact(self) -> None:
        """Merge all batches into the latest to speed up reads; an interruption loses no data."""
        batch_ids = self._batch_ids()
        if len(batch_ids) > 1:
            self._batches.reload(
                self.read().withColumn("batch_id", lit(max(batch_ids)))
            )

    def read(self) -> DataFrame:
        """Return all current rows, splitting the scan by size to parallelize skewed buckets."""
        batch_ids = self._batch_ids()
        batches_df = self._batches.read_unbucketed().filter(
            col("batch_id").isin(batch_ids)
        )
        # Keys are unique within a batch, so a single batch needs no deduplication shuffle.
        return (
            self._winners(batches_df)
            if len(batch_ids) > 1
            else batches_df.drop("batch_id")
        )

    def look_up(self, *values: object, many: bool = False) -> DataFrame:
        """Return a lazy DataFrame of the current rows whose key prefix equals ``values``.

        By default, one task reads the candidate row groups of a single bucket. Set ``many`` to
        parallelize the scan when many rows may match, such as a large fraction of the table.
        """
        key = self.spec.key
        if not 0 < len(values) <= len(key):
            raise ValueError(
                f"{self.spec.name} takes values for the leading columns of {key}"
            )
        result_df = self.read() if many else self._winners(self._batches.read())
        for name, value in zip(key, values):
            result_df = result_df.filter(col(name) == value)
        return result_df

    def _batch_ids(self) -> list[int]:
        return [int(value) for value in self._batches.partitions()]

    def _winners(self, df: DataFrame) -> DataFrame:
        return df.sparkSession.sql(self._winners_sql("{writes}"), writes=df)

    def _winners_sql(self, source: str) -> str:
        """Build the SQL that selects the latest record per key.

        Uses an aggregate rather than a window so that hot keys are reduced before any shuffle.
        """
        spec = self.spec
        names = self._batches.spec.column_names[:-1]
        value_columns = [
            name for name in names if name not in (*spec.key, spec.count_in)
        ]
        latest_expr = f"max_by(struct({_format_column_list(*value_columns)}), struct({_format_column_list(*spec.order_by, 'batch_id')}))"
        exprs = {name: f"{latest_expr}.`{name}`" for name in value_columns}
        exprs[spec.count_in] = f"sum(`{spec.count_in}`)"
        select_list = ", ".join(
            f"{exprs.get(name, _format_column_list(name))} AS `{name}`"
            for name in names
        )
        return f"SELECT {select_list} FROM {source} GROUP BY {_format_column_list(*spec.key)}"


def _format_column_list(*names: str) -> str:
    return ", ".join(f"`{name}`" for name in names)
