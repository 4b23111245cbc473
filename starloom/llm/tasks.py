"""Helpers for running this package's NumPy code inside Spark tasks."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from starloom.llm.texts import strings, iter_text_batches
from starloom.sources.executors import open_folder, ship_library, task_folder

__all__ = ["map_texts", "open_folder", "readable_text", "ship_library", "task_folder"]


def map_texts(
    spark: SparkSession, func: Callable[[list[str]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column in batches, producing one value per row.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """
    ship_library(spark)

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(strings(texts[batch_slice]))
                for batch_slice in iter_text_batches(texts)
            ]
        )

    return apply_in_batches(readable_text())


def readable_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced, so Python can always decode it."""
    return make_valid_utf8("text").alias("text")
