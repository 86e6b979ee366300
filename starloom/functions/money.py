"""Exact arithmetic on monetary amounts.

Amounts are `decimal(38,9)`. At that precision Spark reduces the scale to fit a carry digit, so these
helpers operate on the integer and fractional parts separately to stay exact over the full range.
"""

import operator
from collections.abc import Callable, Collection
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,9)"
_ADDEND_TYPE = "decimal(37,9)"
_FRACTION_TYPE = "decimal(9,9)"
_INTEGRAL_TYPE = "decimal(38,0)"
# The widest decimal with scale 2 that Spark stores in a single 64-bit long.
_NARROW_TYPE = "decimal(18,2)"


def _split_amount(amount: Column) -> tuple[Column, Column]:
    """Split an amount into integer and fractional parts, both with the amount's sign."""
    amount = amount.cast(AMOUNT_TYPE)
    integer_part = F.when(amount < 0, F.ceil(amount)).otherwise(F.floor(amount))
    return integer_part.cast(_INTEGRAL_TYPE), (amount % 1).cast(_FRACTION_TYPE)


def _to_unscaled(amount: Column) -> Column:
    integer_part, fractional_part = _split_amount(amount)
    return integer_part * 10**9 + (fractional_part * 10**9).cast(_INTEGRAL_TYPE)


def _combine_amounts(
    operation: Callable[[Column, Column], Column], left: Column, right: Column
) -> Column:
    """Apply `operation` directly if a carry digit fits, otherwise on the unscaled integers."""
    fast_result = operation(left.try_cast(_ADDEND_TYPE), right.try_cast(_ADDEND_TYPE))
    unscaled = operation(_to_unscaled(left), _to_unscaled(right))
    return F.coalesce(
        fast_result, F.concat(unscaled.cast("string"), F.lit("E-9")).cast(AMOUNT_TYPE)
    )


def add_amounts(left: Column, right: Column) -> Column:
    """Return `left + right`, exact to nine decimal places, or null if either is null."""
    return _combine_amounts(operator.add, left, right)


def subtract_amounts(left: Column, right: Column) -> Column:
    """Return `left - right`, exact to nine decimal places, or null if either is null."""
    return _combine_amounts(operator.sub, left, right)


def is_below_percent(amount: Column, percent: int, base: Column) -> Column:
    """Check whether `amount` is strictly below `percent` (0 to 100) of `base`, without rounding."""
    integer_diff, fractional_diff = (
        a * 100 - b * percent
        for a, b in zip(_split_amount(amount), _split_amount(base))
    )
    # The fractional difference is under 200 in magnitude, so the integer difference can be clamped.
    return (
        F.greatest(F.lit(-200), F.least(integer_diff, F.lit(200))).cast("int")
        + fractional_diff
        < 0
    )


def null_to_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0).cast(AMOUNT_TYPE))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero."""
    return (F.round(amount, 2) * 100).cast(_INTEGRAL_TYPE)


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a `decimal(38,2)` amount."""
    return cents.cast(_INTEGRAL_TYPE) * Decimal("0.01")


def with_narrow_amounts(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    but: Collection[str] = (),
) -> DataFrame:
    """Apply a join, shuffle or sort with pass-through amounts downcast to a third of their width.

    If the downcast would change any amount in a row, that row also carries its original values.
    `but` lists the columns to exclude because `transform` reads their values.
    """
    amount_cols = [
        name for name, dtype in df.dtypes if dtype == AMOUNT_TYPE and name not in but
    ]
    if not amount_cols:
        return transform(df)
    downcast = {name: F.col(name).try_cast(_NARROW_TYPE) for name in amount_cols}
    is_lossless = reduce(
        operator.and_,
        (downcast[n].cast(AMOUNT_TYPE).eqNullSafe(F.col(n)) for n in amount_cols),
    )
    transformed_df = transform(
        df.withColumn(
            "_exact", F.when(~is_lossless, F.struct(*amount_cols))
        ).withColumns(downcast)
    )
    restored = {
        n: F.coalesce(F.col("_exact")[n], F.col(n).cast(AMOUNT_TYPE))
        for n in amount_cols
    }
    return transformed_df.withColumns(restored).drop("_exact")


def share_rounded(amount: Column, weight: Column, total: Column) -> Column:
    """Return `amount * weight / total` for integral decimals, rounded half away from zero.

    `total` must be positive. Uses 64-bit arithmetic where possible, falling back to long division
    over the digits of `amount` so no intermediate value is much larger than `total` or the result.
    """
    amount_long, weight_long, total_long = (
        n.try_cast("bigint") for n in (amount, weight, total)
    )
    doubled_product = F.try_multiply(F.try_multiply(amount_long, weight_long), F.lit(2))
    doubled_quotient = F.call_function("div", doubled_product, total_long)
    fast_result = doubled_quotient - F.call_function("div", doubled_quotient, F.lit(2))

    def accumulate_digit(acc: Column, digit: Column) -> Column:
        dividend = acc[1] * 10 + digit.cast("int") * weight
        return F.array(
            acc[0] * 10 + F.call_function("div", dividend, total), dividend % total
        )

    def round_quotient(acc: Column) -> Column:
        magnitude = acc[0] + (acc[1] * 2 >= total).cast("int")
        return F.when(amount < 0, 0 - magnitude).otherwise(magnitude)

    digits = F.regexp_extract_all(amount.cast("string"), F.lit(r"\d"), 0)
    quotient_and_remainder = F.lit([0, 0]).cast(f"array<{_INTEGRAL_TYPE}>")
    return F.coalesce(
        fast_result,
        F.aggregate(digits, quotient_and_remainder, accumulate_digit, round_quotient),
    )
