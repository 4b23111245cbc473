"""Jobs that rewrite the city CSV files. Untransformed columns pass through as strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, regexp_extract, split

from starloom.functions.numbers import parse_fraction
from starloom.session import run_concurrently
from starloom.sources import paths
from starloom.sources.delimited import CSV, Dialect, read_delimited, write_delimited
from starloom.sources.tables import TableSpec

CITY_POINTS = TableSpec(
    "city_points",
    """
    id BIGINT, name STRING, coords STRING, start_year INT, url_name STRING, country STRING,
    country_state STRING
    """,
)

PARTITIONED = "in_folders"
BALANCED = "balanced"


def parse_point_coordinates(point: Column) -> dict[str, Column]:
    """Parse ``longitude`` and ``latitude`` from WKT like ``POINT(4.9 52.4)``; null if malformed."""
    coordinates = split(regexp_extract(point, r"\A[^(]*\(([^)]*)\)", 1), " ")
    return {
        "longitude": parse_fraction(get(coordinates, 0)),
        "latitude": parse_fraction(get(coordinates, 1)),
    }


def with_coordinates(cities: DataFrame, column: str = "coords") -> DataFrame:
    """Replace a WKT point column with ``longitude`` and ``latitude`` columns."""
    return cities.withColumns(parse_point_coordinates(col(column))).drop(column)


def split_coordinates(
    spark: SparkSession, source: str, output: str, dialect: Dialect = CSV
) -> None:
    """Copy the city CSV files to a new location with separate longitude and latitude columns."""
    write_delimited(
        with_coordinates(read_delimited(spark, source, dialect=dialect)), output
    )


def repartition_files(
    spark: SparkSession,
    source: str,
    output: str,
    folder_column: str,
    file_count: int,
    dialect: Dialect = CSV,
) -> None:
    """Write two copies of a CSV dataset: one partitioned by a column, one in similarly sized files.

    The copies are written to ``<output>/in_folders`` and ``<output>/balanced``. A skewed partition
    is split into multiple files that are written in parallel.
    """
    df = read_delimited(spark, source, dialect=dialect)
    run_concurrently(
        spark,
        lambda: write_delimited(
            df, paths.join(output, PARTITIONED), folders=[folder_column]
        ),
        lambda: write_delimited(
            df.repartition(file_count), paths.join(output, BALANCED)
        ),
    )
