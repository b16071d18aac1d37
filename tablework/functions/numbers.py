"""Strict string parsers. Unlike Spark's casts, these reject padding, exponents, ``NaN`` and ``yes``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, or return null if it is malformed or overflows ``data_type``."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a number with an optional sign and fractional part as a double."""
    return F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def format_plain_decimal(number: Column) -> Column:
    """Format a double without an exponent so it round-trips through :func:`parse_number`. Return null if not finite."""
    text = finite_or_null(number.cast("double")).cast("string")
    # 340 decimal places are enough to represent the smallest double.
    fixed_point = F.call_function(
        "format_number", number.cast("double"), F.lit("0." + "#" * 340)
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)


def whole_number(number: Column) -> Column:
    """Cast a double to bigint if it is integral and fits in 64 bits; otherwise return null."""
    return F.when(
        (number == F.rint(number)) & (number < 2.0**63), number.try_cast("bigint")
    )
