"""Keyed song library tables with full-row, last-write-wins upserts."""

from collections.abc import Sequence

from starloom.operators.keyed_tables import KeyedTableSpec, KeyedTable
from starloom.plans.music.inputs import CATALOG_ORDER
from starloom.sources.warehouse import Warehouse

_COLUMNS = """
    year INT, title STRING, song_id STRING, artist_name STRING, artist_location STRING,
    song_file STRING, line_no INT, writes BIGINT
"""


def open_library(
    warehouse: Warehouse, key: Sequence[str], order_by: Sequence[str] = CATALOG_ORDER
) -> KeyedTable:
    """Return the library table for a lookup key, creating it if it does not exist.

    ``writes`` counts the source records merged into each row. A value above 1 means the key
    does not uniquely identify them.
    """
    spec = KeyedTableSpec(
        "library_by_" + "_".join(key), _COLUMNS, tuple(key), tuple(order_by), "writes"
    )
    return KeyedTable.create(warehouse, spec)
