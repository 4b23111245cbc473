"""Parquet tables defined by table specs and managed in a Spark catalog database.

Each table assumes a single writer, and there are no cross-table transactions.
"""

from __future__ import annotations

import atexit
import hashlib
import json
import secrets
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    when,
)

from starloom.session import using_settings
from starloom.sources import paths
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.tables import TableSpec

_COMPRESSION = "zstd"

# Hadoop commits the output of every completed task in the attempt's working directory. A shared
# directory would also contain task output left behind by a killed application.
_UNIQUE_ATTEMPT_OPTIONS = {
    "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
}

# A task that writes to few partitions keeps a writer open for each instead of sorting and spilling
# all of its rows. Above this limit, Spark falls back to sorting the remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Spark appends the bucket ID to each bucket file's name, as in ``_00003.c000.parquet``.
_BUCKET_ID_PATTERN = r"_([0-9]+)\.[^/_]*$"

_TEMPORARY_WAREHOUSES: list[Warehouse] = []


class Warehouse:
    """A catalog database whose tables are stored under ``location``.

    Args:
        database: The database name in the catalog; derived from the location by default.
        buckets: Bucket count for tables created with ``bucket_by``. Tables join without a
            shuffle only if their counts match. A bucketed join runs one task per bucket, so the
            default is the session's ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.location = paths.qualify_path(spark, location)
        self.database = (
            database or f"wh_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifiers(self.database)} "
            f"LOCATION {_quote_literal(self.location)}"
        )
        catalog_location = unquote(spark.catalog.getDatabase(self.database).locationUri)
        if paths.qualify_path(spark, catalog_location) != self.location:
            raise ValueError(
                f"Database {self.database} lies in {catalog_location}, not in {location}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession, buckets: int | None = None) -> Warehouse:
        """Create a warehouse in shared storage, cleaned up by :func:`drop_temporary_warehouses`."""
        warehouse = cls(spark, create_scratch_folder(spark), buckets=buckets)
        _TEMPORARY_WAREHOUSES.append(warehouse)
        return warehouse

    def identifier(self, name: str) -> str:
        """Return a table's quoted, database-qualified name for use in SQL."""
        return f"{_quote_identifiers(self.database)}.{_quote_identifiers(name)}"

    def read(self, name: str) -> DataFrame:
        """Refresh and read a table, so that writes from other applications are visible."""
        self.spark.catalog.refreshTable(self.identifier(name))
        return self.spark.table(self.identifier(name))

    def read_for_joins(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables for a join, bypassing bucketing if any of them is skewed.

        Bucketed tables join without a shuffle, with one task per bucket. If any bucket is skewed
        according to the session's ``spark.sql.adaptive.skewJoin`` settings, all are read as plain
        files, because Spark splits a hot key only when it shuffles both sides. The rows returned
        are the same either way.
        """
        tables = {name: self.read(name) for name in names}
        details = {name: self.details(name) for name in names}
        bucketed_names = [name for name in names if "num_buckets" in details[name]]
        if any(self._has_hot_bucket(details[name]) for name in bucketed_names):
            for name in bucketed_names:
                reader = self.spark.read.schema(tables[name].schema)
                tables[name] = reader.parquet(details[name]["location"])
        return tables

    def details(self, name: str) -> dict:
        """Return the catalog metadata for a table or view."""
        description_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.identifier(name)} AS JSON"
        )
        return json.loads(description_df.first()[0])

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to a table without creating it."""
        return BlueGreenTable(self, spec) if spec.swapped else Table(self, spec)

    def create(self, spec: TableSpec) -> Table:
        """Create a table if it does not exist."""
        table = self.table(spec)
        table.create()
        return table

    def recreate(self, spec: TableSpec) -> Table:
        """Drop a table if it exists and recreate it empty."""
        self.table(spec).drop()
        return self.create(spec)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table with the data and schema of ``df``, and read it back.

        The data is written to a staging table first, so the query may read the existing table and
        a failed query leaves it unchanged. An interruption between the drop and the rename leaves
        the complete result in ``<name>__next``.
        """
        staging_table = self.recreate(TableSpec(f"{name}__next", df.schema.toDDL()))
        staging_table.append(df)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier(name)}")
        self.spark.sql(
            f"ALTER TABLE {staging_table.identifier} RENAME TO {self.identifier(name)}"
        )
        return self.read(name)

    def _has_hot_bucket(self, details: dict) -> bool:
        """Detect skew by comparing the largest bucket's size on disk with the mean of the rest."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        max_bytes, total_bytes = (
            reader.load(details["location"])
            .groupBy(regexp_extract("path", _BUCKET_ID_PATTERN, 1))
            .agg(F.sum("length").alias("bytes"))
            .agg(F.max("bytes").alias("largest"), F.sum("bytes").alias("total"))
            .fillna(0)
            .first()
        )
        skew_factor, skew_threshold = (
            self.spark.conf.get(f"spark.sql.adaptive.skewJoin.{setting}")
            for setting in ("skewedPartitionFactor", "skewedPartitionThresholdInBytes")
        )
        mean_other_bytes = (total_bytes - max_bytes) / max(
            details["num_buckets"] - 1, 1
        )
        parse_bytes = (
            self.spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        return max_bytes > max(
            float(skew_factor) * mean_other_bytes, parse_bytes(skew_threshold)
        )


@atexit.register
def drop_temporary_warehouses() -> None:
    """Drop the temporary warehouses created by this process, including their catalog entries.

    Runs automatically at exit. Call it explicitly before stopping a metastore-backed session.
    """
    while _TEMPORARY_WAREHOUSES:
        warehouse = _TEMPORARY_WAREHOUSES.pop()
        if warehouse.spark.sparkContext._jsc is not None:
            warehouse.spark.sql(
                f"DROP DATABASE IF EXISTS {_quote_identifiers(warehouse.database)} CASCADE"
            )


class Table:
    """A table defined by a spec. Writes resolve columns by name and apply the declared layout."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec, name: str | None = None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.name = name or spec.name
        self.identifier = warehouse.identifier(self.name)

    @property
    def location(self) -> str:
        """The table's data directory, which is deleted when the table is dropped."""
        return self._details()["location"]

    def create(self) -> None:
        """Create the table if it does not exist; an existing table must match the spec's schema."""
        spec = self.spec
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({spec.schema.toDDL()}) USING parquet",
            f"OPTIONS (compression '{_COMPRESSION}', partitionOverwriteMode 'dynamic')",
        ]
        if spec.partition_by:
            clauses.append(f"PARTITIONED BY ({_quote_identifiers(*spec.partition_by)})")
        if spec.bucket_by:
            clauses.append(f"CLUSTERED BY ({_quote_identifiers(spec.bucket_by)})")
            if spec.sort_by:
                clauses.append(f"SORTED BY ({_quote_identifiers(*spec.sort_by)})")
            clauses.append(f"INTO {self.warehouse.buckets} BUCKETS")
        self.spark.sql(" ".join(clauses))
        expected_dtypes = {
            (field.name, field.dataType.simpleString()) for field in spec.schema
        }
        schema_diff = expected_dtypes ^ set(self.spark.table(self.identifier).dtypes)
        if schema_diff:
            raise ValueError(
                f"Table {self.name} exists with other columns: {sorted(schema_diff)}"
            )

    def drop(self) -> None:
        """Drop the table if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")

    def read(self) -> DataFrame:
        """Read the current rows, with the columns in declared order."""
        return self.warehouse.read(self.name).select(*self.spec.column_names)

    def read_unbucketed(self) -> DataFrame:
        """Like :meth:`read`, but split the input by size to spread a skewed bucket across tasks."""
        if not self.spec.bucket_by:
            return self.read()
        df = self.spark.read.schema(self.spec.schema).parquet(self.location)
        return df.select(*self.spec.column_names)

    def stored_keys(self) -> DataFrame:
        """Return every row's key, first recovering partitions left by an interrupted append."""
        if self.spec.partition_by:
            self.spark.catalog.recoverPartitions(self.identifier)
        return self.read_unbucketed().select(*self.spec.key)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._insert(self._laid_out(df), overwrite=False)

    def reload(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, keeping its schema and layout."""
        output_df = self._laid_out(df)
        if self.spec.partition_by:
            self.spark.sql(f"TRUNCATE TABLE {self.identifier}")
        self._insert(output_df, overwrite=True)

    def replace_partitions(
        self, df: DataFrame, values: Collection[object], grouped: bool = False
    ) -> None:
        """Overwrite the partitions in ``values`` with ``df``, leaving other partitions unchanged.

        A row from any other partition fails the call before anything is replaced. The call is
        idempotent, so retries and reruns are safe. The table must be partitioned by a single date
        or numeric column. Set ``grouped`` to skip the shuffle and sort by partition when rows are
        already clustered that way, as when each input file belongs to one partition.
        """
        (column,) = self.spec.partition_by
        message = format_string(
            "Partition %s is not of this load", col(column).cast("string")
        )
        valid_partition = when(col(column).isin(list(values)), col(column))
        validated_df = df.withColumn(
            column, valid_partition.otherwise(raise_error(message))
        )

        existing_values = self.partitions() & {str(value) for value in values}
        location = self.location if existing_values else None
        partition_paths = {
            value: paths.join(location, f"{column}={value}")
            for value in existing_values
        }
        files_before = {
            value: paths.list_names(self.spark, path)
            for value, path in partition_paths.items()
        }
        grouped = grouped or len(values) == 1
        with using_settings(
            df.sparkSession, _CONCURRENT_WRITER_SETTINGS if grouped else {}
        ):
            self._insert(self._laid_out(validated_df, grouped), overwrite=True)
        # Dynamic overwrite skips partitions with no incoming rows, so drop those explicitly.
        for value, path in partition_paths.items():
            if paths.list_names(self.spark, path) == files_before[value]:
                self.spark.sql(
                    f"ALTER TABLE {self.identifier} "
                    f"DROP PARTITION ({_quote_identifiers(column)} = {_quote_literal(value)})"
                )

    def partitions(self) -> set[str]:
        """Return the committed partition values of a table with a single partition column."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return {row.partition.split("=")[1] for row in partition_rows}

    def _details(self) -> dict:
        return self.warehouse.details(self.name)

    def _laid_out(self, df: DataFrame, grouped: bool = False) -> DataFrame:
        """Shuffle rows so that each partition or bucket is written as a few well-sized files.

        Unlike ``repartition``, a rebalance splits a skewed partition or bucket across tasks.
        """
        spec = self.spec
        df = spec.conform(df)
        if spec.bucket_by:
            bucket_id = pmod(
                F.hash(spec.bucket_by), lit(self._details()["num_buckets"])
            )
            bucketed_df = df.withColumn("_bucket", bucket_id)
            return bucketed_df.hint("rebalance", *spec.partition_by, "_bucket")
        if grouped and not spec.sort_by:
            return df
        if spec.partition_by:
            partitioned_df = df if grouped else df.hint("rebalance", *spec.partition_by)
            return partitioned_df.sortWithinPartitions(
                *spec.partition_by, *spec.sort_by
            )
        return df.orderBy(*spec.sort_by) if spec.sort_by else df

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        aligned_df = df.select(*self.spark.table(self.identifier).columns)
        with using_settings(df.sparkSession, _UNIQUE_ATTEMPT_OPTIONS):
            aligned_df.write.insertInto(self.identifier, overwrite)
        # A micro-batch runs in a separate session, and Spark refreshes the table only there.
        self.spark.catalog.refreshTable(self.identifier)


class BlueGreenTable(Table):
    """A view that points to whichever of two backing tables is live.

    A reload writes to the standby table and then repoints the view in a single catalog update.
    The new rows can therefore be derived from the old ones, and an interruption at any point
    leaves the previous version readable.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        super().__init__(warehouse, spec)
        self._copies = [
            Table(warehouse, spec, f"{spec.name}__{suffix}") for suffix in "ab"
        ]

    @property
    def location(self) -> str:
        return self._live().location

    def create(self) -> None:
        for table in self._copies:
            table.create()
        initial_table = self._copies[0].identifier
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.identifier} AS SELECT * FROM {initial_table}"
        )

    def drop(self) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.identifier}")
        for table in self._copies:
            table.drop()

    def read(self) -> DataFrame:
        return self._live().read()

    def stored_keys(self) -> DataFrame:
        return self._live().stored_keys()

    def append(self, df: DataFrame) -> None:
        self._live().append(df)

    def reload(self, df: DataFrame) -> None:
        table_a, table_b = self._copies
        standby = table_b if self._live() is table_a else table_a
        standby.reload(df)
        self.spark.sql(
            f"ALTER VIEW {self.identifier} AS SELECT * FROM {standby.identifier}"
        )

    def replace_partitions(
        self, df: DataFrame, values: Collection[object], grouped: bool = False
    ) -> None:
        self._live().replace_partitions(df, values, grouped)

    def partitions(self) -> set[str]:
        return self._live().partitions()

    def _live(self) -> Table:
        view_sql = self._details()["view_text"].lower()
        return next(
            table for table in self._copies if table.identifier.lower() in view_sql
        )


def _quote_identifiers(*names: str) -> str:
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
