from datetime import date, datetime

import pytest

from starloom.functions.dates import (
    WeekdayNumbering,
    date_key,
    date_key_parts,
    epoch_seconds,
    truncate_millis_to_second,
    to_utc_timestamp_ntz,
    weekday_number,
)
from tests.support import apply_column_function

SUNDAY = date(2018, 11, 4)
MONDAY = date(2018, 11, 5)
SATURDAY = date(2018, 11, 10)


@pytest.mark.parametrize(
    ("numbering", "expected"),
    [
        (WeekdayNumbering.SUNDAY_IS_1, [1, 2, 7]),
        (WeekdayNumbering.SUNDAY_IS_0, [0, 1, 6]),
        (WeekdayNumbering.MONDAY_IS_0, [6, 0, 5]),
        (WeekdayNumbering.MONDAY_IS_1, [7, 1, 6]),
    ],
)
def test_weekday_numbering_conventions(spark, numbering, expected):
    days = [SUNDAY, MONDAY, SATURDAY]
    assert (
        apply_column_function(
            spark, lambda day: weekday_number(day, numbering), "DATE", days
        )
        == expected
    )


def test_epoch_seconds_rounds_down_before_and_after_epoch(spark):
    millis = [1999, 0, -1, -1000, -1001, None]
    assert apply_column_function(spark, epoch_seconds, "BIGINT", millis) == [
        1,
        0,
        -1,
        -1,
        -2,
        None,
    ]


def test_utc_timestamps_are_unambiguous_during_dst_fall_back(spark):
    millis = [1541309400500, 1541313000500]
    timestamps = apply_column_function(
        spark,
        lambda ts: to_utc_timestamp_ntz(truncate_millis_to_second(ts)),
        "BIGINT",
        millis,
    )
    assert timestamps == [datetime(2018, 11, 4, 5, 30), datetime(2018, 11, 4, 6, 30)]


@pytest.mark.parametrize("part", ["year", "month", "day"])
def test_date_key_round_trips_date_parts(spark, part):
    days = [date(1997, 1, 31), date(2000, 12, 1)]
    assert apply_column_function(spark, date_key, "DATE", days) == [19970131, 20001201]
    parts = apply_column_function(
        spark, lambda day: date_key_parts(date_key(day))[part], "DATE", days
    )
    assert parts == [getattr(day, part) for day in days]
