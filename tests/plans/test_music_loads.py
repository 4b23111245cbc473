import hashlib
import json
from datetime import date

import pytest

from starloom.operators.quality import DataQualityError
from starloom.plans.music import (
    event_files,
    lake_build,
    lookup_tables,
    plan_history,
    scheduled_load,
    staging,
    warehouse_build,
)
from starloom.sources.delimited import read_delimited
from tests.music_files import make_event, write_daily_events, write_sources
from tests.support import fail_on_call, collect_sorted_rows, write_file

EVENT_PATH_TEMPLATE = "/{year}/{month:02d}/{year}-{month:02d}-{day:02d}-events.json"


def columns(warehouse, table_name, *column_names):
    return collect_sorted_rows(warehouse.read(table_name).select(*column_names))


def test_build_lake_joins_on_title_and_refuses_to_overwrite(spark, tmp_path):
    logs_dir, songs_dir = write_sources(tmp_path)
    lake_dir = tmp_path / "lake"
    lake_build.build_lake(
        spark, logs_dir, songs_dir, str(lake_dir), folders_per_artist=True
    )
    plays_df = lake_build.read_lake_plays(spark, str(lake_dir))
    assert collect_sorted_rows(plays_df.groupBy("song_id").count()) == [
        ("s1", 5),
        ("s2", 5),
    ]
    assert (lake_dir / "songplays/year=2018/month=11").is_dir()
    assert (lake_dir / "songs/year=1999/artist_id=id of Bo").is_dir()
    weekdays_df = (
        spark.read.parquet(str(lake_dir / "time")).select("day", "weekday").distinct()
    )
    assert collect_sorted_rows(weekdays_df) == [(1, 5), (2, 6), (4, 1)]
    with pytest.raises(FileExistsError, match="songplays"):
        lake_build.build_lake(spark, logs_dir, songs_dir, str(lake_dir))


def test_staging_by_name_and_by_json_path_appends_same_rows(spark, warehouse, tmp_path):
    logs_dir, _ = write_sources(tmp_path, days=[2])
    staging.stage_events(warehouse, logs_dir)
    staging.stage_events(warehouse, logs_dir, staging.event_json_paths())
    staged_df = warehouse.read("staging_events")
    assert staged_df.count() == 4
    assert collect_sorted_rows(
        staged_df.distinct().select("userid", "registration")
    ) == [
        (7, 1540919166796),
        (None, 1540919166796),
    ]


def test_warehouse_load_assigns_surrogate_keys_and_quarantines_invalid_plays(
    warehouse, tmp_path
):
    logs_dir, songs_dir = write_sources(tmp_path)
    for _ in range(2):
        warehouse_build.create_tables(warehouse)
        warehouse_build.load_tables(warehouse, logs_dir, songs_dir)
    plays = columns(warehouse, "songplays", "songplay_id", "song_id")
    assert plays == [(songplay_id, "s2") for songplay_id in range(4)]
    assert columns(warehouse, "songplays_rejected", "reasons") == [("missing:user_id",)]
    assert columns(warehouse, "users", "user_id", "level") == [
        ("7", "free"),
        ("7", "paid"),
        ("8", "free"),
    ]
    assert (4, 0) in columns(warehouse, "time", "day", "weekday")


def test_export_date_in_file_name_does_not_override_file_date(warehouse, tmp_path):
    _, songs_dir = write_sources(tmp_path, days=[])
    for day, name in [(2, "events"), (1, "export-2018-11-02")]:
        write_file(
            tmp_path / f"2018/11/{day}/{name}.json", json.dumps(make_event(day, 0, "7"))
        )
        date_range = [date(2018, 11, day)] * 2
        scheduled_load.load_days(
            warehouse, f"{tmp_path}/{{year}}/{{month}}/{{day}}", songs_dir, *date_range
        )
    plays = columns(warehouse, "songplays", "session_id", "file_date")
    assert plays == [(1, date(2018, 11, 1)), (2, date(2018, 11, 2))]


def test_scheduled_load_fails_when_reloaded_day_leaves_no_plays(warehouse, tmp_path):
    logs_dir, songs_dir = write_sources(tmp_path, days=[1])
    day = date(2018, 11, 1)
    scheduled_load.load_days(
        warehouse, logs_dir + EVENT_PATH_TEMPLATE, songs_dir, day, day
    )
    write_daily_events(tmp_path, 1, [make_event(1, 0, "7", page="Home")])
    with pytest.raises(DataQualityError, match="table_name=songplays"):
        scheduled_load.load_days(
            warehouse, logs_dir + EVENT_PATH_TEMPLATE, songs_dir, day, day
        )


def test_lookup_tables_return_records_from_latest_file(spark, warehouse, tmp_path):
    header = (
        "artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,"
        "registration,sessionId,song,status,ts,userId"
    )
    template = '{},Logged In,Kim,F,{},Lee,1.5,free,"Aach, BW",PUT,NextSong,1.5E+12,3,{},200,1.54E+12,7'
    write_file(
        tmp_path / "new/2018-11-02-events.csv",
        header,
        template.format("Ada", 4, "Corrected"),
    )
    older_lines = [
        template.format("Ada", 4, "Wrong"),
        template.format("Bo", 2, "Rain"),
        template.format("", 3, ""),
    ]
    write_file(tmp_path / "old/2018-11-01-events.csv", header, *older_lines)
    for batch in ("new", "old"):
        batch_dirs = str(tmp_path / batch), str(tmp_path / f"all-{batch}")
        lookup_tables.build_lookup_tables(warehouse, *batch_dirs)

    assert collect_sorted_rows(lookup_tables.session_item(warehouse, 3, 4)) == [
        ("Ada", "Corrected", 1.5)
    ]
    lookup_tables.compact_lookup_tables(warehouse)
    assert collect_sorted_rows(lookup_tables.session_item(warehouse, 3, 3)) == []
    playlist = lookup_tables.user_session(warehouse, "7", 3).collect()
    assert [row.song for row in playlist] == ["Rain", "Corrected"]
    assert collect_sorted_rows(lookup_tables.song_listeners(warehouse, "Rain")) == [
        (3, 2, 1, "Kim", "Lee")
    ]
    assert columns(warehouse, "event_key_check", "row_count", "distinct_keys") == [
        (2, 2)
    ]
    assert warehouse.read("event_nulls").count() == 11
    (consolidated_file,) = (tmp_path / "all-new").glob("*.csv")
    assert (
        consolidated_file.read_text()
        .splitlines()[1]
        .startswith('"Ada","Kim","F","4","Lee","1.5"')
    )


def test_late_arriving_event_splits_existing_plan_version(
    warehouse, tmp_path, monkeypatch
):
    initial_path = write_daily_events(
        tmp_path,
        1,
        [make_event(1, 0, "7"), make_event(1, 9, "7"), make_event(1, 1, "8")],
    )
    late_path = write_daily_events(tmp_path, 4, [make_event(1, 5, "7", level="paid")])
    plan_history.update_history_from_files(warehouse, initial_path)
    fail_on_call(monkeypatch, plan_history, "insert_ignore", call=1)
    with pytest.raises(InterruptedError):
        plan_history.update_history_from_files(warehouse, late_path)
    assert columns(warehouse, "plan_history", "user_id", "version") == [
        ("7", 1),
        ("8", 1),
    ]
    plan_history.update_history_from_files(warehouse, late_path)

    timestamps = [make_event(1, second, "7")["ts"] for second in range(10)]
    assert collect_sorted_rows(warehouse.read("plan_history")) == [
        ("7", 1, "free", timestamps[0], timestamps[5]),
        ("7", 2, "paid", timestamps[5], timestamps[9]),
        ("7", 3, "free", timestamps[9], None),
        ("8", 1, "free", timestamps[1], None),
    ]
    assert warehouse.read("plan_sightings").count() == 4


def test_csv_export_writes_timestamps_as_integers(spark, tmp_path):
    logs_dir, _ = write_sources(tmp_path, days=[2])
    event_files.export_events(spark, logs_dir, str(tmp_path / "export"))
    exported_df = read_delimited(spark, str(tmp_path / "export"))
    assert len(exported_df.columns) == 18
    assert collect_sorted_rows(exported_df.select("ts", "userid")) == [
        ("1541160000796", "7"),
        ("1541160001796", None),
    ]
