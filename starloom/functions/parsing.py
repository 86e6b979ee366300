"""Parse raw strings into typed values. Invalid input returns null instead of raising an error.

Spark's casts accept more than the source formats allow (a date without a time, a time zone,
non-ASCII digits), so a regex validates the format and the cast only converts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.money import AMOUNT_TYPE

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"
_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT_PATTERN = r"[eE][+-]?\d++"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def safe_timestamp(text: Column) -> Column:
    """Parse `year-month-day hour:minute:second`, allowing surrounding spaces and unpadded fields."""
    return F.when(
        _matches_pattern(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp")
    )


def safe_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign; decimals such as `3.0` are rejected."""
    return F.when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def safe_decimal(text: Column) -> Column:
    """Parse plain or scientific notation, rounding half away from zero to nine decimal places."""
    value = text.try_cast(AMOUNT_TYPE)
    # The cast would reject 0e99 and process a billion digits to round 1e-999999999.
    rounds_to_zero = F.abs(text.try_cast("double")) < 1e-10
    scientific_value = F.when(rounds_to_zero, F.lit(0).cast(AMOUNT_TYPE)).otherwise(
        value
    )
    return F.when(_matches_pattern(text, _DECIMAL_PATTERN), value).when(
        _matches_pattern(text, _DECIMAL_PATTERN + _EXPONENT_PATTERN), scientific_value
    )
