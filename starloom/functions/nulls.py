"""Null checks that, unlike ``DataFrame.dropna``, support predicate pushdown."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def not_null(*columns: str) -> Column:
    """Return whether all of the named columns are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in columns])
