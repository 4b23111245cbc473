import pytest

from starloom.plans.audits.queries import approx_key_profile
from starloom.plans.listening.queries import approx_daily_listeners
from starloom.plans.music.expected_sql import PLAYS
from starloom.plans.music.inputs import ACTIVITY_LOG
from tests.support import collect_sorted_rows, run_duckdb_sql


def assert_close_to_exact(estimates_df, exact_table):
    expected_rows = sorted(zip(*exact_table.to_pydict().values()))
    assert collect_sorted_rows(estimates_df) == [
        (name, row_count, pytest.approx(distinct_count, rel=0.03, abs=1))
        for name, row_count, distinct_count in expected_rows
    ]


def test_listener_estimates_are_close_to_exact_counts(spark, data_dir):
    sql = f"""
        SELECT period, count(*), count(DISTINCT userid)
        FROM {PLAYS},
             unnest([start_time::DATE::VARCHAR, strftime(start_time, '%Y-%m'), 'all']) t(period)
        WHERE userid <> '' GROUP BY period
    """
    assert_close_to_exact(
        approx_daily_listeners(spark, data_dir), run_duckdb_sql(sql, data_dir)
    )


def test_key_estimates_are_close_to_exact_counts(spark, data_dir):
    sql = " UNION ALL ".join(
        f"SELECT '{name}', count({name}), count(DISTINCT {name}) FROM activity_log"
        for name in ACTIVITY_LOG.column_names
    )
    assert_close_to_exact(
        approx_key_profile(spark, data_dir), run_duckdb_sql(sql, data_dir)
    )
