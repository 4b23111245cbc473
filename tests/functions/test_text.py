from starloom.functions.text import braced_list, is_filled, null_if_missing, piece_count
from tests.support import apply_column_function


def test_is_filled_treats_whitespace_as_non_empty(spark):
    assert apply_column_function(spark, is_filled, "STRING", [None, "", " "]) == [
        False,
        False,
        True,
    ]


def test_null_marker_requires_exact_match(spark):
    values = [None, "", "\\N", "\\N ", "N"]
    result = apply_column_function(
        spark, lambda col: null_if_missing(col, "\\N"), "STRING", values
    )
    assert result == [None, None, None, "\\N ", "N"]


def test_piece_count_includes_empty_elements(spark):
    assert apply_column_function(
        spark, piece_count, "STRING", [None, "", "a", "a,,b,"]
    ) == [0, 1, 1, 4]


def test_braced_list_returns_array_or_null(spark):
    cases = {
        "{}": [],
        "{A}": ["A"],
        "{A, B,}": ["A", " B", ""],
        "{A": None,
        "{": None,
        "": None,
    }
    assert apply_column_function(spark, braced_list, "STRING", list(cases)) == list(
        cases.values()
    )
