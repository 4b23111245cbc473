"""User-defined functions (UDFs) and user-supplied SQL."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import udf


@dataclass(frozen=True)
class PythonFunction:
    """A per-value Python function and its result type, such as ``map<string,string>``.

    Values travel to the Python workers in Arrow batches. A null arrives as ``None``.
    """

    body: Callable
    returns: str

    def __call__(self, *arguments: Column | str) -> Column:
        return self._udf()(*arguments)

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the function for use in this session's SQL queries."""
        spark.udf.register(name, self._udf())

    def _udf(self):
        return udf(self.body, self.returns, useArrow=True)


@dataclass(frozen=True)
class SqlFunction:
    """A UDF defined by a SQL expression. Spark inlines it, so there is no call overhead."""

    parameters: str
    returns: str
    body: str

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the function for use in this session's SQL queries."""
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({self.parameters}) "
            f"RETURNS {self.returns} RETURN {self.body}"
        )


def apply_functions(
    df: DataFrame, column: str, functions: Mapping[str, PythonFunction]
) -> DataFrame:
    """Add one column per UDF applied to ``column``. All UDFs share one round trip to Python."""
    return df.withColumns(
        {name: function(column) for name, function in functions.items()}
    )


def run_sql(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    functions: Mapping[str, PythonFunction | SqlFunction] | None = None,
) -> DataFrame:
    """Register the given temp views and UDFs in the session, then run the query."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for name, function in (functions or {}).items():
        function.register(spark, name)
    return spark.sql(sql)
