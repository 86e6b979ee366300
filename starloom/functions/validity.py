"""Predicates on SCD Type 2 versions, valid over the date range `[valid_from, valid_to)`."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_on(day: Column) -> Column:
    """Check if the version is valid on `day`. A null end is open; a null start never matches."""
    return (F.col("valid_from") <= day) & (
        (day < F.col("valid_to")) | F.col("valid_to").isNull()
    )


def has_valid_range() -> Column:
    """Check that the validity range has a start date and is neither empty nor inverted."""
    return F.col("valid_from").isNotNull() & is_valid_on(F.col("valid_from"))


def fields_differ(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Check if two structs differ in any of `fields`, ignoring those null on either side."""
    return F.coalesce(
        reduce(or_, (left[name] != right[name] for name in fields)), F.lit(False)
    )
