"""Primary and foreign key checks for the music star schema, since Parquet enforces neither."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.operators.quality import (
    check_foreign_key,
    check_unique_key,
    enforce_checks,
)
from starloom.operators.reports import union_reports
from starloom.sources.warehouse import Warehouse

DIMENSION_KEYS = {
    "time": "start_time",
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
}

# Each entry is (child table, referenced dimension, shared key column).
_FOREIGN_KEYS = [
    *[("songplays", dimension, key) for dimension, key in DIMENSION_KEYS.items()],
    ("songs", "artists", "artist_id"),
]


def check_key_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the ``checked`` and ``violations`` row counts for every primary and foreign key.

    A dimension deduplicated on whole rows can still violate its primary key, e.g. when a user
    changes plan. Joining on that key then duplicates plays.
    """
    primary_key_report = union_reports(
        check_unique_key(f"{name}.{key}", tables[name], [key])
        for name, key in DIMENSION_KEYS.items()
    )
    foreign_key_report = union_reports(
        check_foreign_key(
            f"{child} -> {parent}", tables[child], tables[parent], {key: key}
        )
        for child, parent, key in _FOREIGN_KEYS
    )
    duplicate_count = col("row_count") - col("distinct_keys")
    return union_reports(
        [
            primary_key_report.withColumns(
                {"checked": col("row_count"), "violations": duplicate_count}
            ),
            foreign_key_report.withColumnRenamed("orphans", "violations"),
        ]
    ).select("check_name", "checked", "violations", "passed")


def check_star(warehouse: Warehouse, enforcing: bool = False) -> DataFrame:
    """Check the primary and foreign keys of the music star schema in a warehouse."""
    report = check_key_constraints(
        {name: warehouse.read(name) for name in ["songplays", *DIMENSION_KEYS]}
    )
    return enforce_checks(report) if enforcing else report
