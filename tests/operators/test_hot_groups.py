"""Tests that operators return the same results whether or not a group is split across tasks."""

from decimal import Decimal
from itertools import accumulate
from math import ceil
from random import Random

from pyspark.sql import functions as F

from starloom.functions.money import AMOUNT_TYPE
from starloom.operators.ordered import scan_groups
from starloom.operators.quantiles import exact_percentiles, impute_medians, with_tiers
from starloom.operators.skew import find_hot_keys, semi_join, anti_join
from starloom.operators.totals import allocate, with_group_totals
from tests.brute_force import group_by_key
from tests.support import assert_same_rows, create_df, collect_rows

NUMBERS_SCHEMA = "who string, turn int, value long"


def numbers(keys=("hot",) * 9 + (None,) * 5 + tuple("abcdefghijkl")):
    rng = Random(4)
    return [(rng.choice(keys), seq, rng.randrange(40)) for seq in range(300)]


def test_find_hot_keys_flags_only_high_frequency_keys(spark):
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(90_000).select(key.alias("key"))
    hot_keys = find_hot_keys(df, ["key"])
    assert collect_rows(df.filter(hot_keys.contains_row()).distinct()) == [
        (None,),
        (-1,),
    ]


def test_semi_and_anti_joins_split_rows_without_fan_out(spark):
    left_df = create_df(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    right_df = create_df(spark, [("a",), ("a",), (None,)], "key string")
    assert collect_rows(semi_join(left_df, right_df, "key")) == [("a",), ("a",)]
    assert collect_rows(anti_join(left_df, right_df, "key")) == [(None,), ("b",)]
    assert collect_rows(anti_join(left_df, right_df, "key", nulls_match=True)) == [
        ("b",)
    ]


def test_window_values_carry_across_slice_boundaries(either_plan):
    def add_window_columns(groups):
        value = F.col("value")
        groups.add_previous("previous", value)
        groups.add_next("next", value)
        groups.add_running_max("highest", value)
        groups.add_running_sum("so_far", value)
        groups.add_total("total", value)
        return groups.rows

    expected = []
    for rows in group_by_key((row[0], row) for row in numbers()).values():
        values = [row[2] for row in rows]
        lag_values = [None, *values]
        lead_values = [*values[1:], None]
        window_rows = zip(
            lag_values, lead_values, accumulate(values, max), accumulate(values)
        )
        expected += [
            (*row, *window_values, sum(values))
            for row, window_values in zip(rows, window_rows)
        ]
    result_df = scan_groups(
        create_df(either_plan, numbers(), NUMBERS_SCHEMA),
        ["who"],
        ["turn"],
        add_window_columns,
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_group_totals_are_added_to_every_row(either_plan):
    rows = numbers(["hot"] * 9 + list("abcdefghijkl"))
    groups = group_by_key((key, value) for key, _, value in rows)
    df = create_df(either_plan, rows, NUMBERS_SCHEMA)
    aggs_by_grain = {
        ("who",): {"total": F.sum("value")},
        ("who", "value"): {"alike": F.count("*")},
    }
    totals_df = with_group_totals(df, aggs_by_grain, find_hot_keys(df, ["who"]))
    expected = (
        (seq, sum(groups[key]), groups[key].count(value)) for key, seq, value in rows
    )
    assert_same_rows(collect_rows(totals_df, "turn", "total", "alike"), expected)


def test_exact_percentiles_are_observed_values(either_plan):
    groups = group_by_key((key, value) for key, _, value in numbers())
    df = create_df(either_plan, [*numbers(), ("a", 0, None)], NUMBERS_SCHEMA)
    percentiles_df = exact_percentiles(df, ["who"], "value", {"median": 50, "p90": 90})
    expected = (
        (
            key,
            len(values),
            *(sorted(values)[ceil(len(values) * p / 100) - 1] for p in (50, 90)),
        )
        for key, values in groups.items()
    )
    assert_same_rows(collect_rows(percentiles_df), expected)


def test_allocations_sum_to_total_amount(either_plan):
    groups = {
        "thirds": (100, [1, 1, 1]),
        "weightless": (-5, [0, 0]),
        "hot": (20, [3] * 40),
    }
    rows = [
        (key, seq, Decimal(amount), Decimal(weight))
        for key, (amount, weights) in groups.items()
        for seq, weight in enumerate(weights)
    ]
    schema = "who string, turn int, amount decimal(38,0), weight decimal(38,0)"
    df = create_df(either_plan, rows, schema)
    allocated_df = allocate(df, ["who"], ["turn"], "amount", "weight", "part")
    assert group_by_key(
        (key, allocation)
        for key, _, allocation in collect_rows(allocated_df, "who", "turn", "part")
    ) == {
        "thirds": [33, 34, 33],
        "weightless": [-3, -2],
        "hot": [1, 0] * 20,
    }


def test_equal_values_share_a_tier(spark):
    values = [row[2] for row in numbers()]
    tiers_df = with_tiers(
        create_df(spark, numbers(), NUMBERS_SCHEMA), {"tier": F.col("value")}, tiers=5
    )
    expected = (
        (v, 1 + 5 * sum(other < v for other in values) // len(values)) for v in values
    )
    assert_same_rows(collect_rows(tiers_df, "value", "tier"), expected)


def test_imputes_nulls_with_exact_lower_median(spark):
    high_precision_value = Decimal("123456789012345.123456789")
    rows = [(Decimal(10 * n), high_precision_value + n, None) for n in range(4)] + [
        (None, None, None)
    ]
    df = create_df(
        spark, rows, f"short {AMOUNT_TYPE}, long {AMOUNT_TYPE}, absent {AMOUNT_TYPE}"
    )
    assert_same_rows(collect_rows(impute_medians(df, df.columns)), [*rows[:4], rows[1]])
