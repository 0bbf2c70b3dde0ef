"""Numeric parsing helpers. Invalid and non-finite values become null, so NaN never reaches an aggregate."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast is too permissive: it also accepts '15d', '0x1p3', 'NaN' and tab-padded strings.
_NUMERIC_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def finite(number: Column) -> Column:
    """Return the number as a double, or null if it is NaN or infinite."""
    # Modulo infinity preserves finite values and maps infinities to NaN, while evaluating the input only once.
    return F.nanvl(number % math.inf, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal with optional sign, fraction, exponent and surrounding spaces; null if invalid."""
    return finite(F.when(text.rlike(_NUMERIC_PATTERN), text).try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null on overflow or any other input, including '3.0'."""
    return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def mask_negative(number: Column) -> Column:
    """Replace negative values with null. Zero is preserved."""
    return F.when(number >= 0, number)


def round_half_even(number: Column, decimals: int = 0) -> Column:
    """Round half to even (banker's rounding) to avoid upward bias in sums of rounded values."""
    return F.bround(number, decimals)


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(number), F.lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator * 100.0, denominator)
