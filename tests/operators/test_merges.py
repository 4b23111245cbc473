import pytest

from starloom import TableSpec
from starloom.operators.merges import insert_ignore, insert_new_rows, upsert_columns
from tests.support import create_df, collect_sorted_rows

SCHEMA = "id INT, at INT, name STRING, level STRING"
FIRST_BATCH = [(1, 1, None, "free"), (1, 2, "Ann", "paid"), (None, 1, "no key", "free")]
SECOND_BATCH = [(1, 3, "Anna", None), (2, 4, "Bo", "free")]


def test_insert_ignore_keeps_existing_rows_and_inserts_earliest_per_new_key(
    spark, warehouse
):
    table = warehouse.create(TableSpec("t", SCHEMA, key=("id",)))
    insert_ignore(table, create_df(spark, SCHEMA, FIRST_BATCH), ["at"])
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        insert_ignore(
            table,
            create_df(spark, SCHEMA, [(1, 0, "earlier", "x"), *SECOND_BATCH]),
            ["at"],
        )
    assert collect_sorted_rows(table.read()) == [
        (1, 1, None, "free"),
        (2, 4, "Bo", "free"),
    ]
    assert files_before < set(table.read().inputFiles())


@pytest.mark.parametrize(
    "leftover",
    ["_temporary/0/task_202001010000_0001_m_000000/at=4", "at=4"],
    ids=["task finished", "files moved but not registered"],
)
def test_orphan_files_from_interrupted_load_do_not_create_duplicates(
    spark, warehouse, leftover
):
    table = warehouse.create(TableSpec("t", SCHEMA, key=("id",), partition_by=("at",)))
    batch_df = create_df(spark, SCHEMA, SECOND_BATCH)
    batch_df.filter("at = 4").drop("at").write.parquet(f"{table.location}/{leftover}")
    insert_ignore(table, batch_df, ["at"])
    assert collect_sorted_rows(table.read()) == SECOND_BATCH


def test_insert_new_rows_deduplicates_with_null_safe_equality(spark, warehouse):
    table = warehouse.create(TableSpec("t", SCHEMA))
    for batch in (FIRST_BATCH + FIRST_BATCH, FIRST_BATCH + SECOND_BATCH):
        insert_new_rows(table, create_df(spark, SCHEMA, batch))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        create_df(spark, SCHEMA, FIRST_BATCH + SECOND_BATCH)
    )


@pytest.mark.parametrize(
    "batches", [[FIRST_BATCH, SECOND_BATCH], [SECOND_BATCH, FIRST_BATCH, SECOND_BATCH]]
)
def test_upsert_uses_latest_value_for_update_columns_and_earliest_for_others(
    spark, warehouse, batches
):
    tracking_columns = "first_seen STRUCT<at INT>, last_seen STRUCT<at INT>"
    spec = TableSpec(
        "t",
        f"id INT, name STRING, level STRING, {tracking_columns}",
        key=("id",),
        swapped=True,
    )
    table = warehouse.create(spec)
    for batch in batches:
        upsert_columns(table, create_df(spark, SCHEMA, batch), ["at"], update=["level"])
    merged_df = table.read().select("id", "name", "level")
    assert collect_sorted_rows(merged_df) == [(1, None, None), (2, "Bo", "free")]


def test_merge_requires_key(spark, warehouse):
    with pytest.raises(ValueError, match="declares no key"):
        insert_ignore(
            warehouse.create(TableSpec("t", SCHEMA)),
            create_df(spark, SCHEMA, SECOND_BATCH),
        )
