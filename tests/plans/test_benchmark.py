import gzip
import random

import pytest

from starloom import Warehouse
from starloom.plans.benchmark import bulk_load, colocated, comparison
from starloom.plans.sales.inputs import LINEITEM, PART, OrderTables
from starloom.session import using_settings
from starloom.sources.delimited import read_delimited
from tests.support import (
    LARGE_DATA_CONF,
    get_final_plan,
    create_df,
    in_order,
    collect_sorted_rows,
    collect_stage_metrics,
)

# All records, valid or malformed, are synthetic test data.
LINES = ['1|2|3|1|5.0|0.1|||"a|b"||1997-01-01 00:00:00.000001\n', "2||||||||| O |\n"]
FILES = {
    "lineitem0000_part_00.gz": LINES[0],
    "lineitem0001_part_00.gz": LINES[1],
    "all_lines.gz": "".join(LINES),
    "part/0.gz": "2|bolt|B|PROMO|1|9.5\n",
    "orders/0.gz": "1|4|O|1.0|1997-01-01|1-URGENT\n",
    "customer/0.gz": "4|C|1|0.0|AUTO\n",
    "supplier/0.gz": "3|S|1|0.0\n",
    "nation/0.gz": "1|NATION_15|1\n",
    "region/0.gz": "1|AMERICA\n",
}


def write_gzip(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(gzip.compress(text.encode()))
    return str(directory)


def test_both_layouts_and_single_file_load_contain_same_rows(
    spark, warehouse, tmp_path
):
    source = write_gzip(tmp_path / "in", FILES)
    optimized_warehouse = Warehouse(spark, str(tmp_path / "laid_out"))
    for _ in range(2):
        bulk_load.load_schemas(
            warehouse, optimized_warehouse, source, f"{source}/all_lines.gz"
        )
    for spec in bulk_load.LAYOUTS:
        assert collect_sorted_rows(warehouse.read(spec.name)) == collect_sorted_rows(
            optimized_warehouse.read(spec.name)
        )
    lineitem_df = optimized_warehouse.read("lineitem")
    assert collect_sorted_rows(lineitem_df) == collect_sorted_rows(
        warehouse.read("lineitem_single_file")
    )
    assert collect_sorted_rows(lineitem_df.select("l_returnflag", "l_linestatus")) == [
        ("a|b", None),
        (None, " O "),
    ]


def test_load_fails_on_malformed_record(warehouse, tmp_path):
    source = write_gzip(tmp_path / "in", {"lines.gz": LINES[0] + "not|a|line\n"})
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        bulk_load.load_single_file(warehouse, f"{source}/lines.gz")


def test_load_fails_on_type_mismatch(warehouse, tmp_path):
    source = write_gzip(tmp_path / "in", {"lines.gz": LINES[0].replace("5.0", "five")})
    with pytest.raises(Exception, match="Malformed l_quantity: 'five'"):
        bulk_load.load_single_file(warehouse, f"{source}/lines.gz")


def test_single_file_load_casts_and_writes_in_parallel(spark, warehouse, tmp_path):
    lines = "".join(f"{n}{LINES[0]}" for n in range(400))
    source = write_gzip(tmp_path / "in", {"lines.gz": lines})
    with using_settings(spark, LARGE_DATA_CONF):
        bulk_load.load_single_file(warehouse, f"{source}/lines.gz")
    loaded_df = warehouse.read("lineitem_single_file")
    assert (loaded_df.count(), len(loaded_df.inputFiles())) == (400, 8)


def generate_lineitem_text(num_rows):
    rng = random.Random(1)
    return "".join(
        f'{n}|2|3|1|5.0|{rng.random()}|||"a\n""{n}""|"| é |\n' for n in range(num_rows)
    )


def test_large_single_file_is_parsed_in_parallel(spark, warehouse, tmp_path):
    source = write_gzip(tmp_path / "in", {"lines.gz": generate_lineitem_text(30_000)})
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        metrics = collect_stage_metrics(
            spark, lambda: bulk_load.load_single_file(warehouse, source)
        )
    loaded_df = warehouse.read("lineitem_single_file")
    expected_df = read_delimited(spark, source, LINEITEM.schema, bulk_load.GZIP_DIALECT)
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(expected_df)
    assert metrics["shuffled"] == 0 and len(loaded_df.inputFiles()) > 4


@pytest.mark.parametrize(
    ("line", "error"),
    [
        ("not|a|line\n", "MALFORMED_RECORD|FAILED_READ_FILE"),
        (LINES[0].replace("5.0", "five"), "Malformed l_quantity: 'five'"),
    ],
    ids=["too few cells", "wrong type"],
)
def test_large_single_file_load_fails_on_malformed_record(
    spark, warehouse, tmp_path, line, error
):
    source = write_gzip(
        tmp_path / "in", {"lines.gz": generate_lineitem_text(10_000) + line}
    )
    small_partitions = using_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "64k"}
    )
    with small_partitions, pytest.raises(Exception, match=error):
        bulk_load.load_single_file(warehouse, source)


def test_both_layouts_return_same_results_for_implicit_joins(
    spark, warehouse, tmp_path
):
    extra_files = {"lineitem0002_part_00.gz": "1|2|3|2|5.0|100.0|0.02||||\n"}
    optimized_warehouse = Warehouse(spark, str(tmp_path / "laid_out"))
    source = write_gzip(tmp_path / "in", FILES | extra_files)
    bulk_load.load_schemas(warehouse, optimized_warehouse, source, with_places=True)
    results_df, timings_df = comparison.compare_layouts(warehouse, optimized_warehouse)
    revenues = [("colocated", 2.0), ("one_dim", 2.0), ("two_dim", 98.0)]
    expected = [(layout, *row) for layout in ("laid_out", "plain") for row in revenues]
    assert (
        collect_sorted_rows(results_df.select("layout", "question", "revenue"))
        == expected
    )
    assert timings_df.filter("plain_seconds > 0 AND saved_percent < 100").count() == 4
    with using_settings(spark, LARGE_DATA_CONF):
        for query in comparison.BENCHMARK_QUERIES.values():
            query_df = comparison.run_query(optimized_warehouse, query)
            plan = query_df._jdf.queryExecution().executedPlan().toString()
            assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("hot", [False, True], ids=["even sales", "a best seller"])
def test_bucketed_join_avoids_shuffle_unless_join_key_is_skewed(spark, warehouse, hot):
    rng = random.Random(1)
    sales = [(0 if hot and n % 3 == 0 else n % 500, rng.random()) for n in range(9000)]
    line_items = [
        {"l_partkey": part_key, "l_extendedprice": price} for part_key, price in sales
    ]
    parts = [{"p_partkey": part_key, "p_name": "{bolt}"} for part_key in range(500)]
    for spec, rows in [
        (PART, parts),
        (LINEITEM, line_items[:4500]),
        (LINEITEM, line_items[4500:]),
    ]:
        warehouse.create(bulk_load.LAYOUTS[spec]).append(
            create_df(spark, spec.columns, rows)
        )
    query = """
        SELECT p_partkey, l_extendedprice FROM lineitem, part
        WHERE l_partkey = p_partkey AND p_name = '{bolt}'
    """
    # Spark splits a skewed partition by map task output, so the bucket must span several scan tasks.
    with using_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.files.maxPartitionBytes": "16k"}
    ):
        result_df = comparison.run_query(warehouse, query)
        plan = get_final_plan(result_df)
        assert collect_sorted_rows(result_df) == in_order(sales)
    assert ("skew=true" in plan, "Exchange" in plan) == (hot, hot)


def test_empty_bucketed_table_can_be_queried(warehouse):
    warehouse.create(bulk_load.LAYOUTS[PART])
    assert collect_sorted_rows(
        comparison.run_query(warehouse, "SELECT count(*) FROM part")
    ) == [(0,)]


def test_colocated_join_avoids_shuffle_and_broadcasts_hot_keys(
    spark, warehouse, awkward_dir
):
    colocated.write_colocated_tables(warehouse, OrderTables(spark, awkward_dir))
    assert warehouse.read("products").filter("best_seller").count() == 1
    with using_settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(colocated.join_lines_to_products(warehouse))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
