"""Jobs that build the wide title table and load it into the warehouse."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators.quality import check_columns, enforce_checks
from starloom.plans.titles.inputs import TitleSources
from starloom.plans.titles.wide_table import TITLE_DETAILS, title_details
from starloom.sources import paths
from starloom.sources.warehouse import Warehouse

DAILY_TITLES = replace(
    TITLE_DETAILS,
    name="daily_titles",
    columns=f"{TITLE_DETAILS.columns}, load_number INT",
    partition_by=("release_year",),
)


def build_wide_table(spark: SparkSession, source: str, output: str) -> str:
    """Join the four title TSV files into one wide Parquet table, overwriting existing output.

    ``source`` contains ``title_basics.tsv``, ``title_crew.tsv``, ``name_basics.tsv`` and
    ``title_ratings.tsv``. Returns the table path, ``<output>/title_details``.
    """
    return write_wide_table(TitleSources.from_tsv(spark, source), output)


def write_wide_table(sources: TitleSources, output: str) -> str:
    """Write the wide table to ``<output>/title_details`` and return that path."""
    table_path = paths.join(output, TITLE_DETAILS.name)
    title_details(sources).write.parquet(table_path, mode="overwrite")
    return table_path


def load_wide_table(
    warehouse: Warehouse,
    source: str,
    not_null: Sequence[str] = (
        "title_key",
        "primary_title",
        "original_title",
        "title_type",
    ),
    non_negative: Sequence[str] = ("average_rating", "num_votes"),
    enforcing: bool = False,
) -> DataFrame:
    """Append the wide table's Parquet data to its warehouse table and run data quality checks.

    Returns the complete report. With ``enforcing``, a failed check fails the job instead.
    """
    table = warehouse.create(TITLE_DETAILS)
    table.append(warehouse.spark.read.parquet(source))
    report = check_columns(table.read(), not_null, non_negative)
    return enforce_checks(report) if enforcing else report


def append_new_titles(
    warehouse: Warehouse, sources: TitleSources, load_number: int
) -> None:
    """Append wide-table rows for titles not yet loaded, tagged with ``load_number``.

    The load is idempotent: retrying after an interruption appends only the missing titles.
    """
    table = warehouse.create(DAILY_TITLES)
    new_titles = title_details(sources.without(table.stored_keys()))
    table.append(new_titles.withColumn("load_number", lit(load_number)))


def append_daily(warehouse: Warehouse, source: str, load_number: int) -> None:
    """Append new titles from the four daily TSV files, leaving existing titles unchanged."""
    append_new_titles(
        warehouse, TitleSources.from_tsv(warehouse.spark, source), load_number
    )
