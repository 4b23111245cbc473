"""String expressions for handling missing values and parsing delimited lists."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_size, coalesce, length, lit, split, when


def is_filled(text: Column) -> Column:
    """Return whether a string is neither null nor empty. Whitespace counts as content."""
    return text.isNotNull() & (text != "")


def null_if_missing(text: Column, *null_markers: str) -> Column:
    """Replace empty strings and strings equal to any of the ``null_markers`` with null."""
    return when(~text.isin("", *null_markers), text)


def split_on_commas(text: Column) -> Column:
    """Split on commas without trimming, preserving order, duplicates and empty elements."""
    return split(text, ",")


def piece_count(text: Column) -> Column:
    """Count the elements returned by :func:`split_on_commas`, or return 0 for null."""
    return coalesce(array_size(split_on_commas(text)), lit(0))


def braced_list(text: Column) -> Column:
    """Parse an array literal such as ``{A,B}`` or ``{}``; return null if a brace is missing."""
    contents = text.substr(lit(2), length(text) - 2)
    return when(text == "{}", array().cast("array<string>")).when(
        text.startswith("{") & text.endswith("}"), split_on_commas(contents)
    )
