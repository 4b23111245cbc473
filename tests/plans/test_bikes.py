from datetime import date
from decimal import Decimal

import pytest

from starloom.operators.quality import DataQualityError
from starloom.plans.bikes import loads, summaries
from starloom.plans.bikes.tables import STATIONS, TRIPS
from starloom.sources.delimited import Dialect
from tests.support import collect_sorted_rows, write_file


def trip(
    trip_id, day="2018-06-01", seconds="60.50", origin="1,Quay", to="2,Park", born=""
):
    return f"{trip_id},{day} 10:00:00,{day} 11:00:00,5,{seconds},{origin},{to},Member,,{born}"


def write_trips(path, *trips):
    return write_file(path, ",".join(TRIPS.column_names), *trips)


def test_load_overwrites_table_and_quarantines_invalid_rows(warehouse, tmp_path):
    invalid_trips = [trip(2, origin="1,"), trip(3, seconds="1" + "0" * 14)]
    trips_path = write_trips(
        tmp_path / "trips.csv", trip(1, born=1945), trip(1, born=2001), *invalid_trips
    )
    stations_path = write_file(
        tmp_path / "stations.csv",
        ",".join(STATIONS.column_names),
        "1,Quay,Aach,1,2,9,2015-01-01",
    )
    for _ in range(2):
        report_df = loads.load_trips_and_stations(
            warehouse, trips_path, stations_path, enforcing=True
        )
    assert collect_sorted_rows(report_df) == [
        ("stations", 1, 0, True),
        ("trips", 2, 2, True),
    ]
    assert collect_sorted_rows(
        warehouse.read("trips_rejected").select("trip_id", "reasons")
    ) == [
        (2, "missing:from_station_name"),
        (3, "out_of_range:tripduration"),
    ]
    summaries.rebuild_rider_and_fleet_tables(warehouse)
    assert warehouse.read("older_riders").columns == TRIPS.column_names
    assert collect_sorted_rows(warehouse.read("city_station_counts")) == [("Aach", 1)]


def test_jobs_fail_on_empty_table(warehouse, tmp_path):
    trips_path = write_trips(tmp_path / "trips.csv")
    with pytest.raises(DataQualityError, match="table_name=trips"):
        loads.load_and_check(warehouse, TRIPS, trips_path, enforcing=True)
    with pytest.raises(DataQualityError, match="table_name=trips"):
        summaries.rebuild_trip_facts(warehouse, trips_path)
    with pytest.raises(DataQualityError, match="table_name=monthly_trips"):
        loads.backfill(
            warehouse, f"{tmp_path}/{{year}}", date(2018, 1, 1), date(2018, 2, 1)
        )


def test_backfill_reads_only_date_range_and_rerun_overwrites_one_month(
    warehouse, tmp_path
):
    write_trips(tmp_path / "2017/11/trips.csv", "outside the range and never parsed")
    write_trips(
        tmp_path / "2017/12/trips.csv", trip(1, "2017-12-31"), trip(1, "2017-12-31")
    )
    write_trips(tmp_path / "2018/2/trips.csv", trip(2), trip(3), trip(4))
    path_template = f"{tmp_path}/{{year}}/{{month}}/trips.csv"
    loads.backfill(warehouse, path_template, date(2017, 12, 15), date(2018, 3, 1))
    write_trips(tmp_path / "2018/2/trips.csv", trip(2, "2018-01-31", seconds=""))
    summary_df = loads.backfill(
        warehouse, path_template, date(2018, 2, 1), date(2018, 2, 1)
    )
    assert collect_sorted_rows(summary_df) == [
        (2017, 12, 2, 1, 0, Decimal("121.00")),
        (2018, 2, 1, 1, 1, None),
    ]


def test_export_date_in_file_name_does_not_affect_month_partition(warehouse, tmp_path):
    source = tmp_path / "a+b 100% é"
    write_trips(
        source / "2018/07/trips.csv", trip(2, "2018-07-02"), trip(3, "2018-07-03")
    )
    write_trips(source / "2018/06/export-2018-07-01.csv", trip(1))
    for month in (date(2018, 7, 1), date(2018, 6, 1)):
        summary_df = loads.backfill(
            warehouse, f"{source}/{{year}}/{{month:02d}}", month, month
        )
    assert collect_sorted_rows(summary_df.select("month", "trips")) == [(6, 1), (7, 2)]
    with pytest.raises(ValueError, match="several periods"):
        loads.backfill(
            warehouse, f"{source}/{{year}}", date(2018, 6, 1), date(2018, 7, 1)
        )


def test_backfill_from_splittable_tsv_preserves_all_null_row(warehouse, tmp_path):
    lines = [",".join(TRIPS.column_names), trip(1), "," * (len(TRIPS.column_names) - 1)]
    write_file(tmp_path / "6/trips.tsv", *[line.replace(",", "\t") for line in lines])
    june = date(2018, 6, 1)
    dialect = Dialect("\t", single_line=True)
    summary_df = loads.backfill(warehouse, f"{tmp_path}/{{month}}", june, june, dialect)
    assert collect_sorted_rows(summary_df.select("month", "trips")) == [(6, 2)]


def test_builds_summaries_from_unvalidated_trips(warehouse, tmp_path):
    trips_path = write_trips(
        tmp_path / "trips.csv",
        trip(1, seconds="0.01", origin="1,Quay", to="2,Park"),
        trip(2, seconds="0.01", origin="1,New Quay", to="1,Quay"),
        trip(3, seconds="-0.01", origin="3,One way", to=","),
    )
    summaries.rebuild_station_traffic(warehouse, trips_path)
    assert collect_sorted_rows(warehouse.read("station_traffic")) == [
        (1, "New Quay", 2, 1),
        (1, "Quay", 2, 1),
    ]
    summaries.rebuild_trip_facts(warehouse, trips_path)
    assert collect_sorted_rows(warehouse.read("trip_facts")) == [
        (5, Decimal("0.01"), Decimal("-0.01"), pytest.approx(0.01 / 3, rel=1e-12))
    ]
