"""Lossless canonical string formatting for decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    trim,
    when,
)

# Decimal strings: ASCII digits with an optional sign, decimal point and exponent.
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Fixed-point strings that are canonical apart from trailing zeros. Excludes negative zero.
FIXED_POINT_PATTERN = r"\A(?:-(?=[0.]*+[1-9]))?(?:0|[1-9]\d{0,17})\.\d{1,18}\z"
INTEGER_PATTERN = r"\A-?\d+\z"
MAX_DIGITS = 18


def to_plain_string(number: Column) -> Column:
    """Format a decimal at full scale without an exponent, which a regular cast may produce."""
    return number.try_cast("string")


def strip_trailing_zeros(text: Column) -> Column:
    """Strip trailing zeros and any trailing point. The input must contain a decimal point."""
    return rtrim(rtrim(text, lit("0")), lit("."))


def canonical_decimal(text: Column) -> Column:
    """Normalize a decimal string to its shortest plain notation without rounding.

    Returns null if the input is invalid or needs over 18 digits on either side of the point.
    """
    return when(text.rlike(FIXED_POINT_PATTERN), strip_trailing_zeros(text)).when(
        text.rlike(DECIMAL_PATTERN), _normalize_decimal_string(text)
    )


def _normalize_decimal_string(text: Column) -> Column:
    digits = _significant_digits(text)
    # Reject exponents too large for any in-range value; the cast would try to compute 10**exponent.
    exponent = concat(lit("0"), regexp_extract(text, r"[eE][+-]?(\d+)", 1))
    exponent_in_range = exponent.try_cast("int") <= length(text) + MAX_DIGITS
    number = text.try_cast(f"decimal({2 * MAX_DIGITS},{MAX_DIGITS})")
    normalized = when(exponent_in_range, strip_trailing_zeros(to_plain_string(number)))
    return when(digits == "", "0").when(
        _significant_digits(normalized) == digits, normalized
    )


def _significant_digits(text: Column) -> Column:
    """Extract mantissa digits without leading or trailing zeros. Only rounding can change them."""
    return trim(regexp_replace(text, r"[eE].*|[+.-]", ""), lit("0"))
