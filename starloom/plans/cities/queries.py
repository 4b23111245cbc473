"""Reports over the ``city_points`` table in a directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.lookups import map_column_values
from starloom.plans.cities.files import CITY_POINTS
from starloom.sources.tables import read_table

# Maps country names to the codes used in reports.
COUNTRY_CODES = {
    "Netherlands": "NL",
    "Germany": "DE",
    "France": "FR",
    "United States": "USA",
}


def city_country_codes(
    spark: SparkSession,
    data_dir: str,
    codes: Mapping[str, str] = COUNTRY_CODES,
    strict: bool = False,
) -> DataFrame:
    """Look up each city's country code.

    An unmapped country yields null, or fails the job if ``strict`` is set.
    """
    cities = read_table(spark, data_dir, CITY_POINTS).select("id", "country")
    return map_column_values(cities, "country", codes, "country_code", strict)
