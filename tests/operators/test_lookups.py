import pytest

from starloom.operators.lookups import map_column_values
from tests.support import create_df, collect_sorted_rows


def test_strict_mapping_reports_unknown_value(spark):
    df = create_df(spark, "country STRING", [("France",), ("france",)])
    codes = {"France": "FR"}
    lenient_df = map_column_values(df, "country", codes, "code")
    assert collect_sorted_rows(lenient_df) == [("France", "FR"), ("france", None)]
    assert collect_sorted_rows(
        map_column_values(df.limit(1), "country", codes, "code", True)
    ) == [("France", "FR")]
    with pytest.raises(Exception, match="Unknown country: 'france'"):
        map_column_values(df, "country", codes, "code", strict=True).collect()
