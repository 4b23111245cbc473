"""Incremental, exactly-once staging of event files."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.music.inputs import stream_events
from starloom.plans.music.staging import DATED_STAGING_EVENTS, cast_numeric_columns
from starloom.sources import paths
from starloom.sources.file_streams import run_available_now


def stage_new_events(
    spark: SparkSession, logs: str, output: str, files_per_batch: int | None = None
) -> None:
    """Append unprocessed event files to a Parquet staging directory, then stop.

    The directory holds the checkpoint and a log of committed files, so an interruption at any
    point neither loses nor duplicates rows.
    """
    events_df = cast_numeric_columns(stream_events(spark, logs, files_per_batch))
    writer = DATED_STAGING_EVENTS.conform(events_df).writeStream.format("parquet")
    writer = writer.partitionBy("file_date").option("path", output)
    run_available_now(writer, checkpoint=paths.join(output, "_progress"))


def read_staged_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the events committed by :func:`stage_new_events`."""
    return spark.read.schema(DATED_STAGING_EVENTS.schema).parquet(output)
