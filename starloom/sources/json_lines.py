"""Read JSON Lines files directly, or extract individual fields as strings for staging."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    get_json_object,
    lower,
    monotonically_increasing_id,
    struct,
    transform_keys,
    trim,
)
from pyspark.sql.types import StringType, StructField, StructType

# Read ``*.json`` and ``*.json.gz`` files recursively, ignoring marker files and directory names.
RECURSIVE_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{json,json.gz}",
}

_JSON_PATH = re.compile(
    r"\$(\.(?P<dotted>[^.\[]+)|\['(?P<bracketed>[^']+)'\])(?P<deeper>.*)"
)


def read_json_tree(
    spark: SparkSession,
    location: str | Sequence[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Recursively read JSON Lines files, failing on any malformed record.

    Keys must match the ``schema`` field names exactly. Without a schema, an extra pass infers one.
    """
    return spark.read.options(**RECURSIVE_READ_OPTIONS).json(
        location, schema=schema, mode="FAILFAST"
    )


def position_in_file() -> Column:
    """Return a sort key for line order within a file. Apply it directly after the read."""
    return struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("serial")
    )


def read_fields_by_name(
    spark: SparkSession, location: str | Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read the given top-level keys as string columns, matching names case-insensitively."""
    lines_df = (
        spark.read.options(**RECURSIVE_READ_OPTIONS)
        .text(location)
        .filter(trim("value") != "")
    )
    record = from_json("value", "map<string,string>", {"mode": "FAILFAST"})
    parsed_df = lines_df.select(
        transform_keys(record, lambda key, _: lower(key)).alias("record")
    )
    return parsed_df.select(
        [col("record")[name.lower()].alias(name) for name in columns]
    )


def read_fields_by_path(
    spark: SparkSession, location: str | Sequence[str], json_paths: Mapping[str, str]
) -> DataFrame:
    """Read string columns using a name-to-JSONPath mapping such as ``{"city": "$.address.city"}``.

    The reader extracts all top-level keys in a single parse. Only nested paths require their part
    of the record to be parsed again.
    """
    top_level_fields, columns = {}, []
    for name, path in json_paths.items():
        path_match = _JSON_PATH.fullmatch(path)
        if not path_match:
            raise ValueError(
                f"Column {name} needs a path like $.key or $['key'], not {path}"
            )
        key = path_match["dotted"] or path_match["bracketed"]
        top_level_fields[key] = StructField(key, StringType())
        value = col(f"`{key}`")
        if path_match["deeper"]:
            value = get_json_object(value, "$" + path_match["deeper"])
        columns.append(value.alias(name))
    return read_json_tree(
        spark, location, StructType([*top_level_fields.values()])
    ).select(columns)
