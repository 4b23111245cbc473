"""Audience metrics: listener counts, top songs and page visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    substring_index,
    year,
)

from starloom.functions.dates import to_utc_timestamp_ntz
from starloom.functions.nulls import not_null
from starloom.functions.text import is_filled, null_if_missing
from starloom.operators.profiling import SKETCH_PRECISION
from starloom.operators.ranking import descending_sort_order, top_k_per_group


def rank_monthly_songs(songplays: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most played catalog songs per month and subscription level.

    ``songplays`` is a fact table with one row per play.
    """
    start_utc = to_utc_timestamp_ntz(col("start_time"))
    counts = (
        songplays.filter(not_null("song_id"))
        .groupBy(
            year(start_utc).alias("year"),
            month(start_utc).alias("month"),
            "level",
            "song_id",
        )
        .agg(
            count("*").alias("plays"),
            count_distinct(null_if_missing(col("user_id"))).alias("listeners"),
        )
    )
    return top_k_per_group(
        counts, ["year", "month", "level"], descending_sort_order("plays", "song_id"), k
    )


def estimate_listeners(plays: DataFrame) -> DataFrame:
    """Return exact play counts and approximate distinct listeners per UTC day, month and ``all``.

    Plays are scanned once to build daily HyperLogLog sketches, which are merged for the monthly
    and overall estimates.
    """
    daily_sketches = (
        plays.filter(is_filled(col("user_id")))
        .groupBy(to_utc_timestamp_ntz(col("start_time")).cast("date").alias("day"))
        .agg(
            count("*").alias("plays"),
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("listeners"),
        )
    )
    day = col("day").cast("string")
    periods = array(day, substring_index(day, "-", 2), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("listeners_estimate"),
        )
    )


def count_distinct_users_by(events: DataFrame, column: str) -> DataFrame:
    """Count distinct non-null user IDs, grouped by ``column``."""
    return events.groupBy(column).agg(count_distinct("userid").alias("users"))


def find_pages_without_logged_out_visits(events: DataFrame) -> DataFrame:
    """Return the pages in the log that were never visited by a logged-out user (empty user ID)."""
    return (
        events.filter(not_null("page"))
        .groupBy("page")
        .agg(bool_or(col("userid").eqNullSafe("")).alias("reached"))
        .filter(~col("reached"))
        .select("page")
    )
