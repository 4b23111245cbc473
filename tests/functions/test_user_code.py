import pytest

from starloom.functions.user_code import (
    PythonFunction,
    SqlFunction,
    apply_functions,
    run_sql,
)
from tests.support import get_final_plan, create_df, collect_sorted_rows


def test_python_udfs_receive_nulls_and_can_return_maps(spark):
    udfs = {
        "lower": PythonFunction(lambda text: text and text.lower(), "string"),
        "missing": PythonFunction(lambda text: text is None, "boolean"),
        "parts": PythonFunction(
            lambda text: {"first": (text or "?")[0]}, "map<string,string>"
        ),
    }
    titles_df = create_df(spark, "title STRING", [("ΟΔΟΣ İ",), (None,)])
    assert [
        tuple(row) for row in apply_functions(titles_df, "title", udfs).collect()
    ] == [
        ("ΟΔΟΣ İ", "οδος i\u0307", False, {"first": "Ο"}),
        (None, None, True, {"first": "?"}),
    ]


@pytest.mark.parametrize(
    "double",
    [SqlFunction("n INT", "INT", "2 * n"), PythonFunction(lambda n: 2 * n, "int")],
)
def test_run_sql_supports_subqueries_and_registered_udfs(spark, double):
    sql = "WITH twice AS (SELECT doubled(n) AS n FROM numbers) SELECT sum(n) FROM (FROM twice)"
    numbers_df = create_df(spark, "n INT", [(1,), (2,)])
    assert collect_sorted_rows(
        run_sql(spark, sql, {"numbers": numbers_df}, {"doubled": double})
    ) == [(6,)]


def test_implicit_join_is_planned_as_equi_join(spark):
    tables = {"odd": spark.range(1, 10, 2), "small": spark.range(4)}
    joined_df = run_sql(
        spark, "SELECT odd.id FROM odd, small WHERE odd.id = small.id", tables
    )
    assert collect_sorted_rows(joined_df) == [(1,), (3,)]
    assert "HashJoin" in get_final_plan(joined_df)
