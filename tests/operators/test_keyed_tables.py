from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error

from starloom.operators.keyed_tables import KeyedTableSpec, KeyedTable
from tests.support import get_final_plan, create_df, collect_sorted_rows

SCHEMA = "id INT, at INT, name STRING, level STRING"
USERS = KeyedTableSpec(
    "users", f"{SCHEMA}, n BIGINT", key=("id",), order_by=("at",), count_in="n"
)
FIRST_BATCH = [(1, 1, None, "free"), (1, 2, "Ann", "paid"), (None, 1, "no key", "free")]
SECOND_BATCH = [(1, 3, "Anna", None), (2, 4, "Bo", "free")]
MERGED_ROWS = [(1, 3, "Anna", None, 3), (2, 4, "Bo", "free", 1)]
ALBUMS_SPEC = KeyedTableSpec(
    "albums",
    "year INT, artist STRING, title STRING",
    key=("year", "artist"),
    order_by=("title",),
)


@pytest.fixture
def albums(spark, warehouse):
    rows = [(1960 + n % 20, f"artist {9 - n // 20}", f"album {n}") for n in range(60)]
    table = KeyedTable.create(warehouse, ALBUMS_SPEC)
    table.upsert(create_df(spark, ALBUMS_SPEC.columns, rows))
    return table


@pytest.mark.parametrize(
    "batches",
    [
        [FIRST_BATCH, SECOND_BATCH],
        [SECOND_BATCH, FIRST_BATCH],
        [FIRST_BATCH + SECOND_BATCH, []],
    ],
)
def test_upsert_replaces_entire_row_with_latest_record(spark, warehouse, batches):
    table = KeyedTable.create(warehouse, USERS)
    assert collect_sorted_rows(table.read()) == []
    for batch in batches:
        table.upsert(create_df(spark, SCHEMA, batch))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(warehouse.read("users"))
        == MERGED_ROWS
    )


def test_upsert_prefers_incoming_row_on_tie(spark, warehouse):
    table = KeyedTable.create(warehouse, replace(USERS, columns=SCHEMA, count_in=None))
    for name in ("wrong", "corrected"):
        table.upsert(create_df(spark, SCHEMA, [(1, 1, name, None)]))
    assert collect_sorted_rows(table.read()) == [(1, 1, "corrected", None)]


def test_small_upsert_adds_one_file_without_rewriting_existing_files(
    spark, albums, tmp_path
):
    def snapshot_files():
        return {(path, path.stat().st_mtime_ns) for path in tmp_path.rglob("*.parquet")}

    files_before = snapshot_files()
    albums.upsert(
        create_df(spark, ALBUMS_SPEC.columns, [(1970, "artist 8", "reissue")])
    )
    assert (
        files_before < snapshot_files()
        and len(snapshot_files()) == len(files_before) + 1
    )
    assert collect_sorted_rows(albums.look_up(1970, "artist 8")) == [
        (1970, "artist 8", "reissue")
    ]


def test_upserts_apply_exactly_once_across_failures_retries_and_compaction(
    spark, warehouse
):
    table = KeyedTable.create(warehouse, USERS)
    second_batch_df = create_df(spark, SCHEMA, SECOND_BATCH)
    table.upsert(create_df(spark, SCHEMA, FIRST_BATCH), batch_id=1)
    with pytest.raises(Exception, match="power cut"):
        table.upsert(
            second_batch_df.withColumn("name", raise_error("power cut")), batch_id=2
        )
    # Simulate the uncommitted output of a run that is killed after moving its files into place.
    uncommitted_df = second_batch_df.withColumn("n", lit(1).cast("bigint"))
    uncommitted_df.write.parquet(f"{warehouse.location}/users__batches__a/batch_id=2")
    assert collect_sorted_rows(table.read()) == [(1, 2, "Ann", "paid", 2)]

    for _ in range(2):
        table.upsert(second_batch_df, batch_id=2)
    assert collect_sorted_rows(table.read()) == MERGED_ROWS
    table.compact()
    table.upsert(second_batch_df, batch_id=2)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(warehouse.read("users"))
        == MERGED_ROWS
    )
    assert all("batch_id=2" in file for file in table.read().inputFiles())
    with pytest.raises(ValueError, match="Batch 1 comes after batch 2"):
        table.upsert(second_batch_df, batch_id=1)


@pytest.mark.parametrize("many", [False, True])
def test_key_prefix_lookups_are_read_only(albums, monkeypatch, many):
    monkeypatch.delattr(DataFrameWriter, "__init__")
    assert collect_sorted_rows(albums.look_up(1970, many=many)) == [
        (1970, "artist 7", "album 50"),
        (1970, "artist 8", "album 30"),
        (1970, "artist 9", "album 10"),
    ]
    assert collect_sorted_rows(albums.look_up(1970, "artist 8", many=many)) == [
        (1970, "artist 8", "album 30")
    ]
    assert collect_sorted_rows(albums.look_up(1900, many=many)) == []
    with pytest.raises(ValueError, match="leading columns"):
        albums.look_up(1970, "artist 8", "one too many")


def test_key_lookup_prunes_to_one_bucket_without_shuffle(albums):
    plan = get_final_plan(albums.look_up(1970))
    assert "SelectedBucketsCount: 1 out of 8" in plan and "Exchange" not in plan


def test_reads_single_or_compacted_batch_without_shuffle(spark, albums):
    assert "Exchange" not in get_final_plan(albums.read())
    albums.upsert(
        create_df(spark, ALBUMS_SPEC.columns, [(1970, "artist 8", "reissue")])
    )
    merged_rows = collect_sorted_rows(albums.read())
    assert len(merged_rows) == 60 and (1970, "artist 8", "reissue") in merged_rows
    albums.compact()
    assert "Exchange" not in get_final_plan(albums.read())
    assert collect_sorted_rows(albums.read()) == merged_rows
