import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit

from starloom.operators.ordering import (
    split_into_range_batches,
    with_row_number,
    with_running_totals,
)
from starloom.session import using_settings
from tests.support import LARGE_DATA_CONF, create_df, in_order, collect_sorted_rows

SCHEMA = "user STRING, ts INT, item INT, flag INT"


@pytest.fixture(autouse=True)
def many_slices(spark):
    with using_settings(spark, LARGE_DATA_CONF):
        yield


def events(users, copies=0):
    rng = random.Random(3)
    rows = [
        (rng.choice(users), rng.randrange(12), rng.randrange(3), rng.choice([0, 1]))
        for _ in range(400)
    ]
    rows = [(*key, flag) for key, flag in {row[:3]: row[3] for row in rows}.items()]
    rows += [(users[0], 5, 9, 1)] * copies + [(users[0], None, 0, None)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    pairs = [(n % 7, n) for n in range(300)]
    df = create_df(spark, "a INT, b INT", pairs).repartition(partitions)
    numbered_df = with_row_number(df, "n", [desc("a"), "b"], start=10)
    sorted_pairs = sorted(pairs, key=lambda pair: (-pair[0], pair[1]))
    assert collect_sorted_rows(numbered_df) == sorted(
        (*pair, n) for n, pair in enumerate(sorted_pairs, start=10)
    )


def test_unordered_row_numbers_are_contiguous_with_empty_partitions(spark):
    df = spark.range(0, 100, numPartitions=10).filter("id BETWEEN 25 AND 34 OR id > 95")
    assert collect_sorted_rows(with_row_number(df, "n", start=0).select("n")) == [
        (n,) for n in range(14)
    ]
    assert collect_sorted_rows(with_row_number(df.filter("false"), "n", ["id"])) == []


def test_numbers_duplicate_rows_in_parallel(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=4).select(
        lit("same").alias("value")
    )
    numbered_df = with_row_number(duplicates_df, "n", ["value"])
    assert collect_sorted_rows(numbered_df.select("n")) == [
        (n,) for n in range(1, 4001)
    ]
    assert len(numbered_df.inputFiles()) == 4


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize(
    "rows",
    [
        events([str(n) for n in range(40)]),
        events(["hot"] * 20 + [None] * 20 + [str(n) for n in range(3)]),
        events([str(n) for n in range(40)], copies=300),
    ],
    ids=["even", "hot users", "hot copies"],
)
def test_running_totals_match_window_functions(spark, rows, descending):
    df = create_df(spark, SCHEMA, rows)
    totals_df = with_running_totals(
        df,
        col("flag"),
        partition_by=["user"],
        order_by=["ts"],
        descending=descending,
        tie_breakers=["item"],
        by_row="by_row",
        by_range="by_range",
    )
    ts_order = desc("ts") if descending else asc("ts")
    flag_sum = F.sum(coalesce("flag", lit(0)))
    user_window = Window.partitionBy("user")
    expected_df = df.withColumns(
        {
            "by_row": flag_sum.over(
                user_window.orderBy(ts_order, "item").rowsBetween(-(1 << 63), 0)
            ),
            "by_range": flag_sum.over(user_window.orderBy(ts_order)),
        }
    )
    assert totals_df.columns == expected_df.columns
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("values", [[], [None], [1, 1], [None, *range(50)]])
def test_range_batches_are_ordered_and_preserve_all_rows(spark, values):
    rows = [(value,) for value in values]
    batches = [
        collect_sorted_rows(df)
        for df in split_into_range_batches(create_df(spark, "n INT", rows), "n", 3)
    ]
    assert in_order(row for batch in batches for row in batch) == in_order(rows)
    non_null_values = [n for batch in batches for (n,) in batch if n is not None]
    assert non_null_values == sorted(non_null_values)
    assert len(batches) == 3 or len(values) < 3
