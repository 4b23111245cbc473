import os
from datetime import datetime

import pytest
from starloom.sources.warehouse import BlueGreenTable
from starloom.streaming import hourly_plays, staging, star_refresh
from tests.music_files import make_event, write_daily_events, write_sources
from tests.support import fail_on_call, collect_sorted_rows


def test_each_file_is_staged_once_regardless_of_modification_time(spark, tmp_path):
    logs, _ = write_sources(tmp_path, days=[1, 2])
    output_dir = str(tmp_path / "staged")
    staging.stage_new_events(spark, logs, output_dir, files_per_batch=1)
    os.utime(write_daily_events(tmp_path, 4), (1e9, 1e9))
    for _ in range(2):
        staging.stage_new_events(spark, logs, output_dir)
    df = staging.read_staged_events(spark, output_dir).selectExpr(
        "day(file_date) AS day", "userid"
    )
    assert collect_sorted_rows(df) == [
        (1, 7),
        (1, 7),
        (1, None),
        (2, 7),
        (2, None),
        (4, 7),
        (4, 8),
    ]


def test_hourly_totals_count_late_plays_once_after_restart(
    warehouse, tmp_path, monkeypatch
):
    logs, _ = write_sources(tmp_path, days=[1, 2])
    hourly_plays.update_hourly_plays(warehouse, logs)
    write_daily_events(tmp_path, 4)
    fail_on_call(monkeypatch, BlueGreenTable, "reload", call=1)
    with pytest.raises(Exception, match="InterruptedError"):
        hourly_plays.update_hourly_plays(warehouse, logs)
    hourly_plays.update_hourly_plays(warehouse, logs)
    assert collect_sorted_rows(
        warehouse.spark.table(warehouse.identifier("hourly_plays"))
    ) == [
        (datetime(2018, 11, 1, 12), "free", 3, 601.5),
        (datetime(2018, 11, 2, 12), "free", 1, 200.5),
        (datetime(2018, 11, 2, 12), "paid", 1, 200.5),
        (datetime(2018, 11, 4, 12), "free", 1, 200.0),
    ]


def test_empty_table_fails_refresh_only_when_enforcing(warehouse, tmp_path, caplog):
    logs, songs = write_sources(tmp_path, days=[])
    write_daily_events(tmp_path, 1, [make_event(1, 0, "")])
    with pytest.raises(Exception, match="table_name=users"):
        star_refresh.refresh_star_from_files(warehouse, logs, songs, enforcing=True)
    caplog.clear()
    star_refresh.refresh_star_from_files(warehouse, logs, songs)
    assert "table_name=users" in caplog.text
