from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error, udf

from starloom import TableSpec, Warehouse
from starloom.session import using_settings
from starloom.sources.warehouse import drop_temporary_warehouses
from tests.support import (
    LARGE_DATA_CONF,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    collect_stage_metrics,
)

BASE_SPEC = TableSpec("items", "day INT, id BIGINT, name STRING")
PARTITIONED_SPEC = replace(BASE_SPEC, partition_by=("day",))
BUCKETED_SPEC = replace(BASE_SPEC, bucket_by="id", sort_by=("id",))
SORTED = replace(BASE_SPEC, sort_by=("id",))
SWAPPED_SPEC = replace(BASE_SPEC, swapped=True)


def items(spark, *rows):
    return create_df(spark, BASE_SPEC.columns, rows)


@pytest.mark.parametrize(
    "spec",
    [BASE_SPEC, PARTITIONED_SPEC, BUCKETED_SPEC, SORTED, SWAPPED_SPEC],
    ids=["plain", "daily", "bucketed", "sorted", "swapped"],
)
def test_table_lifecycle(spark, warehouse, spec):
    warehouse.create(spec).append(items(spark, (1, 10, "a")))
    table = warehouse.create(spec)
    table.append(
        create_df(spark, "name STRING, extra INT, id INT, day INT", [("b", 0, 20, 2)])
    )
    assert collect_sorted_rows(table.read()) == [(1, 10, "a"), (2, 20, "b")]
    table.reload(items(spark, (3, 30, "c")))
    sql_df = spark.sql(f"SELECT day, id, name FROM {warehouse.identifier('items')}")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(sql_df)
        == [(3, 30, "c")]
    )
    assert collect_sorted_rows(warehouse.recreate(spec).read()) == []


def test_append_fails_on_missing_column(spark, warehouse):
    with pytest.raises(AnalysisException, match="name"):
        warehouse.create(BASE_SPEC).append(
            create_df(spark, "day INT, id INT", [(1, 1)])
        )


def test_rejects_mismatched_table_schema_or_database_location(
    spark, warehouse, tmp_path
):
    warehouse.create(BASE_SPEC)
    with pytest.raises(ValueError, match="other columns.*'id', 'bigint'"):
        warehouse.create(replace(BASE_SPEC, columns="day INT, id STRING, name STRING"))
    with pytest.raises(ValueError, match="lies in"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_replace_overwrites_schema(spark, warehouse):
    warehouse.replace("result", items(spark, (1, 10, "a")))
    assert collect_sorted_rows(warehouse.replace("result", spark.range(2))) == [
        (0,),
        (1,),
    ]


def test_failed_replace_preserves_existing_table(spark, warehouse):
    original_df = warehouse.replace("result", items(spark, (1, 10, "a")))
    with pytest.raises(Exception, match="power cut"):
        warehouse.replace(
            "result", original_df.selectExpr("int(raise_error('power cut')) AS other")
        )
    assert collect_sorted_rows(warehouse.read("result")) == [(1, 10, "a")]
    assert collect_sorted_rows(
        warehouse.replace("result", original_df.select("name"))
    ) == [("a",)]
    assert not spark.catalog.tableExists(warehouse.identifier("result__next"))


def test_write_leaves_session_conf_unchanged(spark, warehouse):
    original_conf = spark.conf.getAll
    warehouse.create(BASE_SPEC).append(items(spark, (1, 10, "a")))
    assert spark.conf.getAll == original_conf and not any(
        "attempt" in key for key in original_conf
    )


def test_temporary_warehouse_uses_bucket_count_and_is_dropped_from_catalog(spark):
    temp_warehouse = Warehouse.temporary(spark, buckets=3)
    table = temp_warehouse.create(BUCKETED_SPEC)
    table.append(items(spark, *[(1, n, "a") for n in range(50)]))
    assert len(table.read().inputFiles()) == 3
    drop_temporary_warehouses()
    assert not spark.catalog.databaseExists(temp_warehouse.database)


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "it's here")).create(PARTITIONED_SPEC)
    table.append(items(spark, (1, 10, "a")))
    assert collect_sorted_rows(spark.read.parquet(table.location)) == [(10, "a", 1)]
    assert (tmp_path / "it's here/items/day=1").is_dir()


def test_replace_partitions_preserves_other_partitions_and_clears_emptied_ones(
    spark, warehouse
):
    table = warehouse.create(PARTITIONED_SPEC)
    table.replace_partitions(
        items(spark, (1, 10, "a"), (2, 20, "b"), (3, 30, "c")), [1, 2, 3]
    )
    for _ in range(2):
        table.replace_partitions(items(spark, (2, 21, "new")), [2, 3])
        assert collect_sorted_rows(table.read()) == [(1, 10, "a"), (2, 21, "new")]


@pytest.mark.parametrize("foreign", [1, None])
def test_replace_partitions_rejects_rows_outside_target_partitions(
    spark, warehouse, foreign
):
    table = warehouse.create(PARTITIONED_SPEC)
    table.replace_partitions(items(spark, (1, 10, "a"), (2, 20, "b")), [1, 2])
    with pytest.raises(Exception, match="is not of this load"):
        table.replace_partitions(
            items(spark, (2, 21, "new"), (foreign, 11, "stray")), [2]
        )
    assert collect_sorted_rows(table.read()) == [(1, 10, "a"), (2, 20, "b")]


def make_items_df(spark, num_days):
    return spark.range(400, numPartitions=1).selectExpr(
        f"id % {num_days} AS day", "id", "'a' AS name"
    )


def test_grouped_rows_are_neither_shuffled_nor_sorted(spark, warehouse):
    table = warehouse.create(PARTITIONED_SPEC)
    df = make_items_df(spark, 3)
    metrics = collect_stage_metrics(
        spark, lambda: table.replace_partitions(df, range(3), grouped=True)
    )
    assert metrics == {"shuffled": 0, "buffered": 0}
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_task_can_write_more_partitions_than_open_file_limit(spark, warehouse):
    table = warehouse.create(PARTITIONED_SPEC)
    df = make_items_df(spark, 40)
    table.replace_partitions(df, range(40), grouped=True)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_replace_partitions_evaluates_input_once_per_run(spark, warehouse):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda day: call_count.add(1) or day, "int").asNondeterministic()
    df = items(spark, (1, 10, "a")).withColumn("day", counting_udf("day"))
    for _ in range(2):
        warehouse.create(PARTITIONED_SPEC).replace_partitions(df, [1])
    assert call_count.value == 2


def test_failed_reload_preserves_swapped_table(spark, warehouse):
    table = warehouse.create(SWAPPED_SPEC)
    table.reload(items(spark, (1, 10, "a")))
    with pytest.raises(Exception, match="power cut"):
        table.reload(table.read().withColumn("name", raise_error("power cut")))
    assert collect_sorted_rows(warehouse.read("items")) == [(1, 10, "a")]
    for expected_id in (11, 12, 13):
        table.reload(table.read().withColumn("id", col("id") + 1))
        assert collect_sorted_rows(warehouse.read("items")) == [(1, expected_id, "a")]


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, BUCKETED_SPEC], ids=["folder", "bucket"]
)
def test_skewed_partition_or_bucket_is_written_by_multiple_tasks(
    spark, warehouse, spec
):
    skewed_df = spark.range(0, 8000, numPartitions=4).selectExpr(
        "1 AS day", "7 AS id", "md5(string(id)) AS name"
    )
    table = warehouse.create(spec)
    with using_settings(spark, LARGE_DATA_CONF):
        table.append(skewed_df)
    assert len(table.read().inputFiles()) == 4


def test_co_bucketed_tables_join_without_shuffle(spark, warehouse):
    left, right = (
        warehouse.create(replace(BUCKETED_SPEC, name=name)) for name in ("l", "r")
    )
    for table in (left, right):
        table.append(items(spark, (1, 10, "a"), (1, 11, "b")))
    with using_settings(spark, LARGE_DATA_CONF):
        assert "Exchange" not in get_final_plan(left.read().join(right.read(), "id"))
