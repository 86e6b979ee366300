"""Tests that a refresh checks referential integrity on keys alone and downcasts shuffled amounts."""

from decimal import Decimal

from starloom.functions.money import AMOUNT_TYPE, with_narrow_amounts
from starloom.operators.skew import repeat_per_match, orphan_keys, exclude_keys
from tests.growth.watching import SHUFFLE_EXCHANGE, get_query_plan
from tests.support import create_df, collect_rows


def references(spark):
    child_df = create_df(
        spark,
        zip(["once", "twice", "gone", "gone", None], range(5)),
        "key string, n int",
    )
    return child_df, create_df(
        spark, zip(["once", "twice", "twice", "unused", None]), "key string"
    )


def test_repeat_per_match_does_not_shuffle_rows(as_if_large):
    matched = repeat_per_match(*references(as_if_large), "key")
    assert SHUFFLE_EXCHANGE not in get_query_plan(matched)
    assert collect_rows(matched) == [("once", 0), ("twice", 1), ("twice", 1)]


def test_orphan_keys_are_counted_and_excluded(as_if_large):
    child_df, parent_df = references(as_if_large)
    orphans = orphan_keys(child_df, parent_df, "key")
    assert collect_rows(orphans) == [("gone", 2)]
    assert collect_rows(exclude_keys(child_df, orphans, "key")) == [
        ("once", 0),
        ("twice", 1),
    ]


def test_downcasting_amounts_is_lossless(spark):
    amount_strings = [
        "12.5",
        "-0.01",
        "0.000000001",
        "9999999999999999.995",
        "1e16",
        "-" + "9" * 29,
    ]
    amounts = [None, *map(Decimal, amount_strings)]
    df = create_df(
        spark,
        [(a, b) for a in amounts for b in amounts],
        f"a {AMOUNT_TYPE}, b {AMOUNT_TYPE}",
    )

    def shuffle(downcast_df):
        assert dict(downcast_df.dtypes)["a"] == "decimal(18,2)"
        return downcast_df.repartition(2)

    shuffled_df = with_narrow_amounts(df, shuffle)
    assert (shuffled_df.dtypes, collect_rows(shuffled_df)) == (
        df.dtypes,
        collect_rows(df),
    )
