"""Numeric parsing and arithmetic helpers that tolerate dirty data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    conv,
    lit,
    nullif,
    substring,
    try_divide,
    when,
)

# Stricter than a cast, which also accepts 'NaN', 'Infinity', '12d' and hexadecimal floats.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

_INFINITY = float("inf")
_HEX_DIGITS_PER_WORD = 16


def sql_double(value: float) -> str:
    """Return a SQL expression for the exact double value, including NaN and infinities."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite."""
    return F.abs(value) < _INFINITY


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for other text or on overflow."""
    value = text.try_cast("double")
    return when(is_finite(value) & text.rlike(_DECIMAL_PATTERN), value)


def ledger_amount(text: Column) -> Column:
    """Parse a ledger amount, returning 0 if it is null and null if it is malformed."""
    return parse_number(coalesce(text, lit("0")))


def exact_quantity(text: Column) -> Column:
    """Parse an amount as decimal(26,8), returning null unless it is above 0 and below 10^18."""
    # Check the range first because a decimal cast expands exponents such as 1e-999999999.
    in_range = parse_number(text).between(1e-9, 1e18)
    return nullif(when(in_range, text.try_cast("decimal(26,8)")), lit(0))


def hex_to_double(hex_string: Column, length: int) -> Column:
    """Convert an unsigned hex string of `length` digits, a multiple of 16, to a double."""
    value = lit(0.0)
    for start in range(1, length, _HEX_DIGITS_PER_WORD):
        word = conv(substring(hex_string, start, _HEX_DIGITS_PER_WORD), 16, 10)
        value = value * float(16**_HEX_DIGITS_PER_WORD) + word.cast("double")
    return value


def from_base_units(units: Column, decimals: Column) -> Column:
    """Convert on-chain base units to whole units of an asset."""
    return try_divide(units, F.pow(lit(10.0), decimals))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over rows that match `condition`, ignoring nulls and defaulting to 0."""
    return coalesce(F.sum(when(condition, value)), lit(0))
