"""Date and time expressions, all independent of the session and system time zones."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    dayofweek,
    expr,
    lit,
    month,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    weekday,
    year,
)


class WeekdayNumbering(Enum):
    """Day-of-week numbering conventions, as (first day, its number)."""

    SUNDAY_IS_1 = ("Sunday", 1)
    SUNDAY_IS_0 = ("Sunday", 0)
    MONDAY_IS_0 = ("Monday", 0)
    MONDAY_IS_1 = ("Monday", 1)


def weekday_number(day: Column, numbering: WeekdayNumbering) -> Column:
    """Return a date's day-of-week number under the given convention."""
    first_day, first_number = numbering.value
    days_since_first = weekday(day) if first_day == "Monday" else dayofweek(day) - 1
    return days_since_first + first_number


def epoch_seconds(millis: Column) -> Column:
    """Convert epoch milliseconds to seconds, rounding down even for values before 1970."""
    return call_function("div", millis - pmod(millis, lit(1000)), lit(1000))


def truncate_millis_to_second(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the second."""
    return timestamp_seconds(epoch_seconds(millis))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def date_key(day: Column) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key, such as 19970131."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_key_parts(key: Column) -> dict[str, Column]:
    """Extract the ``year``, ``month`` and ``day`` from a :func:`date_key`."""
    return {
        "year": (key / 10000).cast("int"),
        "month": (key / 100).cast("int") % 100,
        "day": key % 100,
    }
