"""Streaming aggregation of song plays by hour and subscription level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, timestamp_millis

from starloom.plans.music.facts import extract_plays
from starloom.plans.music.inputs import stream_events
from starloom.session import using_settings
from starloom.sources import paths
from starloom.sources.file_streams import await_termination, start_available_now
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse

HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    "hour_start TIMESTAMP, level STRING, plays BIGINT, seconds_played DOUBLE",
    swapped=True,
)

_MILLIS_PER_HOUR = 3_600_000

# Partial aggregation before the shuffle means the state store receives only a few rows per hour,
# regardless of event volume. Each state partition adds checkpoint files to every micro-batch.
_STATE_PARTITIONS = 4


def aggregate_hourly_plays(events_df: DataFrame) -> DataFrame:
    """Aggregate play count and duration by UTC hour and subscription level (batch or streaming)."""
    hour_start = timestamp_millis(col("ts") - pmod("ts", lit(_MILLIS_PER_HOUR)))
    return (
        extract_plays(events_df)
        .groupBy(hour_start.alias("hour_start"), "level")
        .agg(count("*").alias("plays"), F.sum("length").alias("seconds_played"))
    )


def update_hourly_plays(
    warehouse: Warehouse, logs: str, files_per_batch: int | None = None
) -> None:
    """Update the stored hourly totals from unprocessed event files.

    There is no watermark, because late events must always be counted and a year of totals is only
    thousands of rows. Each micro-batch swaps in the complete totals, so replays are idempotent.
    """
    table = warehouse.create(HOURLY_PLAYS)
    totals_df = aggregate_hourly_plays(
        stream_events(warehouse.spark, logs, files_per_batch)
    )
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.reload(batch_df)
    )
    checkpoint = paths.join(warehouse.location, "_progress", HOURLY_PLAYS.name)
    with using_settings(
        warehouse.spark, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    ):
        query = start_available_now(writer, checkpoint)
    await_termination(query)
