"""Table specifications: schema, constraints and storage layout."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import CharType, StringType, StructField, StructType, VarcharType

from starloom.sources import paths


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        name: The table name.
        columns: SQL column definitions. ``NOT NULL``, ``VARCHAR(n)`` and ``DECIMAL(p,s)`` are
            constraints that :mod:`starloom.operators.constraints` validates rows against.
        key: Primary key columns; :mod:`starloom.operators.merges` enforces their uniqueness.
        partition_by: Partition columns.
        bucket_by: Bucketing column, used to speed up joins and lookups.
        sort_by: Sort order within each file, which enables data skipping for range filters.
        swapped: Keep a live and a standby copy (blue-green), so that the table can be rewritten
            from its own rows while it stays readable. Required for upserts.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()
    swapped: bool = False

    @cached_property
    def declared(self) -> StructType:
        """The declared schema, including constraints."""
        return StructType.fromDDL(self.columns)

    @cached_property
    def schema(self) -> StructType:
        """The read and write schema: all columns nullable, with CHAR and VARCHAR as STRING."""
        bounded_string_types = (CharType, VarcharType)
        return StructType(
            [
                StructField(
                    field.name,
                    (
                        StringType()
                        if isinstance(field.dataType, bounded_string_types)
                        else field.dataType
                    ),
                )
                for field in self.declared
            ]
        )

    @property
    def column_names(self) -> list[str]:
        """The column names in declared order."""
        return self.schema.fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` by name and cast them to their types."""
        return df.selectExpr(
            *[
                f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in self.schema
            ]
        )


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with the spec's schema."""
    return spark.read.schema(spec.schema).parquet(
        paths.join(data_dir, f"{spec.name}.parquet")
    )
