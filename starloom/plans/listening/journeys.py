"""Per-user event sequences: downgrade phases, periods between home page visits, and playlists.

The log can be heavily skewed toward one account or toward logged-out visitors as a group, so
running counts are computed with :func:`starloom.operators.ordering.with_running_totals`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from starloom.functions.text import is_filled
from starloom.operators.merges import get_last_per_key
from starloom.operators.ordering import with_running_totals
from starloom.operators.skew import find_hot_keys
from starloom.plans.music.event_files import filter_events_with_artist
from starloom.plans.music.facts import PLAY_PAGE

HOME_PAGE = "Home"
DOWNGRADE_PAGE = "Submit Downgrade"

_EVENT_COLUMNS = ("userid", "sessionid", "iteminsession", "ts", "page")


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Return events that have both a user ID and a session ID."""
    return events.filter(is_filled(col("userid")) & col("sessionid").isNotNull())


def label_phases(events: DataFrame) -> DataFrame:
    """Flag downgrades and add ``phase``, the user's downgrade count at or after each event."""
    flagged = filter_identified_events(events).select(
        *_EVENT_COLUMNS, "level", _page_indicator(DOWNGRADE_PAGE).alias("downgraded")
    )
    return with_running_totals(
        flagged,
        col("downgraded"),
        partition_by=["userid"],
        order_by=["ts"],
        descending=True,
        by_range="phase",
    )


def label_periods(events: DataFrame) -> DataFrame:
    """Label each play and home page visit with the user's running count of home page visits.

    In ``period_by_time``, events with the same timestamp share a period. In ``period_by_row``, a
    play that ties with a visit but precedes it in the session stays in the previous period.
    """
    return with_running_totals(
        _filter_plays_and_home_visits(events).select(*_EVENT_COLUMNS, "file_date"),
        _page_indicator(HOME_PAGE),
        partition_by=["userid"],
        order_by=["ts"],
        tie_breakers=["sessionid", "iteminsession", "file_date"],
        by_row="period_by_row",
        by_range="period_by_time",
    ).select(*_EVENT_COLUMNS, "period_by_time", "period_by_row")


def mean_plays_per_period(events: DataFrame) -> DataFrame:
    """Compute the mean play count between home page visits, excluding periods with no plays."""
    events_with_period = with_running_totals(
        _filter_plays_and_home_visits(events).select(
            "userid", "ts", _page_indicator(HOME_PAGE).alias("visit")
        ),
        col("visit"),
        partition_by=["userid"],
        order_by=["ts"],
        by_range="period",
    )
    return (
        events_with_period.filter(col("visit") == 0)
        .groupBy("userid", "period")
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("plays"),
            count("*").alias("periods"),
            avg("count").alias("mean_plays"),
        )
    )


def build_playlists(events: DataFrame) -> DataFrame:
    """Number each user session's plays in item order, deduplicating by latest ``file_date``."""
    session_key = ["userid", "sessionid"]
    item_key = [*session_key, "iteminsession"]
    detail_columns = ["artist", "song", "firstname", "lastname"]
    plays = filter_events_with_artist(filter_identified_events(events)).select(
        *item_key, *detail_columns, "file_date"
    )
    numbered = with_running_totals(
        get_last_per_key(plays, item_key, ["file_date"]).drop("file_date"),
        lit(1),
        partition_by=session_key,
        order_by=["iteminsession"],
        by_row="position",
        hot=find_hot_keys(plays, session_key),
    )
    return numbered.select(*item_key, col("position").cast("int"), *detail_columns)


def _filter_plays_and_home_visits(events: DataFrame) -> DataFrame:
    return events.filter(col("page").isin(HOME_PAGE, PLAY_PAGE))


def _page_indicator(page: str) -> Column:
    return col("page").eqNullSafe(page).cast("int")
