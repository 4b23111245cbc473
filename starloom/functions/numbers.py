"""Numeric parsing for untrusted input. Invalid values return null and never raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rint, when


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as an int, ignoring surrounding spaces."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def parse_fraction(text: Column, data_type: str = "double") -> Column:
    """Parse a float or double like :func:`parse_integer`, with an optional fractional part."""
    number = text.try_cast(data_type)
    is_valid_format = text.rlike(r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z")
    return when(is_valid_format & (F.abs(number) < float("inf")), number)


def parse_digits(text: Column) -> Column:
    """Parse a string consisting only of 1 to 18 ASCII digits, which always fits in a bigint."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def whole_part(text: Column) -> Column:
    """Parse a number in any notation, such as ``1.54E+12``, truncating toward zero to a bigint."""
    number = text.try_cast("double")
    in_range = (number >= -(2.0**63)) & (number < 2.0**63)
    is_integer = text.rlike(r"\A[+-]?[0-9]+\z")
    return when(is_integer, text.try_cast("bigint")).when(
        in_range, number.try_cast("bigint")
    )


def fits_money(amount: Column) -> Column:
    """Return whether :func:`to_money` is non-null, as a range predicate that can be pushed down."""
    return (amount > -1e16) & (amount < 1e16)


def to_money(amount: Column) -> Column:
    """Convert a double to ``decimal(18,2)``, rounding half-up to cents.

    Spark casts a double to a decimal via a string. Prices are nearly always whole cents
    already, so those values take a much cheaper integer fast path.
    """
    cents = rint(amount * 100)
    is_whole_cents = (F.abs(amount) < 1e12) & (cents / 100 == amount)
    from_cents = cents.cast("bigint").cast("decimal(15,0)") * expr("0.01BD")
    return when(is_whole_cents, from_cents).otherwise(amount.try_cast("decimal(18,2)"))
