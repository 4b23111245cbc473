"""The four title sources. All columns are strings; an empty string or ``\\N`` means null."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.text import null_if_missing
from starloom.sources import paths
from starloom.sources.delimited import read_unquoted_tsv
from starloom.sources.tables import TableSpec, read_table

TITLE_BASICS = TableSpec(
    "title_basics",
    """
    tconst STRING, titletype STRING, primarytitle STRING, originaltitle STRING, isadult STRING,
    startyear STRING, endyear STRING, runtimeminutes STRING, genres STRING
    """,
)
TITLE_CREW = TableSpec("title_crew", "tconst STRING, directors STRING, writers STRING")
NAME_BASICS = TableSpec("name_basics", "nconst STRING, primaryname STRING")
TITLE_RATINGS = TableSpec(
    "title_ratings", "tconst STRING, averagerating STRING, numvotes STRING"
)
TITLE_TABLES = (TITLE_BASICS, TITLE_CREW, NAME_BASICS, TITLE_RATINGS)

_NULL_MARKER = "\\N"


@dataclass(frozen=True)
class TitleSources:
    """The four sources with missing values as nulls. Each is unique on its first column."""

    titles: DataFrame
    crew: DataFrame
    names: DataFrame
    ratings: DataFrame

    @classmethod
    def from_tsv(cls, spark: SparkSession, data_dir: str) -> TitleSources:
        """Read each source from ``<table name>.tsv``, which may be a file or a directory."""
        raw_dfs = [
            read_unquoted_tsv(
                spark, paths.join(data_dir, f"{spec.name}.tsv"), spec.column_names
            )
            for spec in TITLE_TABLES
        ]
        return cls(*map(_normalize_nulls, raw_dfs))

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> TitleSources:
        """Read the four sources from Parquet tables."""
        return cls(*[read_title_source(spark, data_dir, spec) for spec in TITLE_TABLES])

    def without(self, title_keys: DataFrame) -> TitleSources:
        """Exclude the given titles to avoid the cost of resolving their crews."""
        return self._narrowed(title_keys, "left_anti")

    def only(self, title_keys: DataFrame) -> TitleSources:
        """Filter to the given titles so that only their crews are resolved."""
        return self._narrowed(title_keys, "left_semi")

    def _narrowed(self, title_keys: DataFrame, how: str) -> TitleSources:
        keys = title_keys.toDF("tconst")
        titles, crew = (df.join(keys, "tconst", how) for df in (self.titles, self.crew))
        return replace(self, titles=titles, crew=crew)


def read_title_source(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read one of the sources from its Parquet table, with missing values as nulls."""
    return _normalize_nulls(read_table(spark, data_dir, spec))


def _normalize_nulls(cells: DataFrame) -> DataFrame:
    key_col, *value_cols = cells.columns
    cleaned_cols = [
        null_if_missing(col(name), _NULL_MARKER).alias(name) for name in value_cols
    ]
    return cells.select(key_col, *cleaned_cols)
