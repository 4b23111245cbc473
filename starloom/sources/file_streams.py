"""Incremental file ingestion with Structured Streaming."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starloom.sources import paths
from starloom.sources.json_lines import RECURSIVE_READ_OPTIONS
from starloom.sources.scratch import cached
from starloom.sources.warehouse import Table

# By default Spark skips files more than a week older than the newest one it has seen, which would
# silently drop late-arriving files.
_MAX_FILE_AGE = "36500d"


def stream_json_tree(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream records from JSON Lines files as they arrive in a directory tree."""
    reader = spark.readStream.options(
        **RECURSIVE_READ_OPTIONS, maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(location, schema=schema, mode="FAILFAST")


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available files, then stop. The next run resumes from the checkpoint."""
    await_termination(start_available_now(writer, checkpoint))


def start_available_now(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query like :func:`run_available_now`, but without waiting for it to finish.

    The query keeps the session settings that are in effect when it starts.
    """
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def await_termination(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def load_batches(
    stream_df: DataFrame, load_batch: Callable[[DataFrame, int], None], target: Table
) -> None:
    """Call ``load_batch`` with each available micro-batch, cached to avoid reparsing, and its ID.

    An interrupted batch is replayed with the same ID and files, so ``load_batch`` must be
    idempotent. The checkpoint is stored under the ``target`` table and is dropped along with it.
    """

    def load_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            load_batch(batch_df, batch_id)

    run_available_now(
        stream_df.writeStream.foreachBatch(load_cached_batch),
        paths.join(target.location, "_progress"),
    )
