"""Assign each row a day or month based on the resolved path template that matched its file."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, replace, substring_index, url_decode

from starloom.operators.lookups import map_column_values


def with_period(
    df: DataFrame,
    paths_by_date: Mapping[date, Sequence[str]],
    output_column: str,
    path_column: str = "_metadata.file_path",
) -> DataFrame:
    """Add the source file's period to rows read directly from ``resolve_dated_paths`` locations.

    Other dates in the path, such as an export date, are ignored. Raises ``ValueError`` if a
    location maps to more than one date.
    """
    period_by_location = {
        location: day
        for day, locations in paths_by_date.items()
        for location in locations
    }
    if len(period_by_location) < sum(map(len, paths_by_date.values())):
        raise ValueError("The template names the same location for several periods")
    (depth,) = {location.count("/") + 1 for location in period_by_location}
    encoded_location = substring_index(path_column, "/", depth)
    location = url_decode(replace(encoded_location, lit("+"), lit("%2B")))
    return map_column_values(
        df.withColumn(output_column, location),
        output_column,
        period_by_location,
        output_column,
        strict=True,
    )
