import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starloom.functions.numbers import (
    fits_money,
    parse_digits,
    parse_fraction,
    parse_integer,
    to_money,
    whole_part,
)
from tests.support import apply_column_function

NON_NUMERIC_VALUES = [None, "", " ", "x", "1 2", "٣", "0x1F"]


@pytest.mark.parametrize(
    ("parse", "numbers", "others"),
    [
        (
            parse_integer,
            {" 12 ": 12, "+7": 7, "-0": 0},
            ["1.0", "1e3", "7\n", "2147483648"],
        ),
        (
            parse_fraction,
            {"8": 8.0, " -0.50": -0.5},
            ["8.", ".5", "8,5", "NaN", "9" * 400],
        ),
        (parse_digits, {"007": 7, "9" * 18: 10**18 - 1}, ["-1", " 1", "1\n", "1" * 19]),
        (
            whole_part,
            {"1.54E+12": 1_540_000_000_000, "-1.9": -1, str(2**63 - 1): 2**63 - 1},
            ["1e30", "9.223372036854775808e18", str(2**63), "NaN"],
        ),
    ],
)
def test_parsers_return_number_or_null(spark, parse, numbers, others):
    invalid_values = NON_NUMERIC_VALUES + others
    parsed = apply_column_function(spark, parse, "STRING", [*numbers, *invalid_values])
    assert parsed == [*numbers.values(), *[None] * len(invalid_values)]


def test_to_money_matches_decimal_half_up_rounding(spark):
    rng = random.Random(1)
    amounts = [1.005, -1.005, 0.125, -0.0, 999999999999.99, 1e15]
    amounts += [
        round(rng.uniform(-1e9, 1e9), rng.choice([0, 2, 3])) for _ in range(2000)
    ]
    expected = [
        Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in amounts
    ]
    assert apply_column_function(spark, to_money, "DOUBLE", amounts) == expected


def test_to_money_returns_null_for_overflow_and_non_finite_values(spark):
    amounts = [None, 1e16, -1e300, float("inf"), float("nan")]
    assert apply_column_function(spark, to_money, "DOUBLE", amounts) == [None] * len(
        amounts
    )
    assert not any(apply_column_function(spark, fits_money, "DOUBLE", amounts))
    max_valid = [1e16 - 2]
    assert apply_column_function(spark, to_money, "DOUBLE", max_valid) == [
        Decimal(10**16 - 2)
    ]
    assert apply_column_function(spark, fits_money, "DOUBLE", max_valid) == [True]
