"""Strict numeric parsing and exact integer arithmetic. Invalid input yields null."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone is too lenient: it also accepts tabs, "1d", "0x1p3", "NaN" and "Infinity".
# Digits are listed explicitly: Java matches a character class without ranges in one table lookup.
_NON_INTEGER_CHAR_PATTERN = "[^-+ 0123456789]"
_NON_DECIMAL_CHAR_PATTERN = "[^-+ 0123456789.eE]"


def integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, ignoring surrounding spaces."""
    return F.when(~text.rlike(_NON_INTEGER_CHAR_PATTERN), text.try_cast("long"))


def parse_double(text: Column) -> Column:
    """Parse a double with optional sign, decimal point and exponent. Overflow yields infinity."""
    return F.when(~text.rlike(_NON_DECIMAL_CHAR_PATTERN), text.try_cast("double"))


def finite_number(text: Column) -> Column:
    """Parse a double, returning null unless it is finite."""
    number = parse_double(text)
    return F.when(is_finite(number), number)


def is_finite(number: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) <= sys.float_info.max


def floor_div(number: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function("div", number, F.lit(divisor)) - (number % divisor < 0).cast(
        "int"
    )


def widen_to_decimal(number: str) -> Column:
    """Cast an integer column to decimal so sums and differences of longs do not overflow."""
    return F.col(number).cast("decimal(20,0)")
