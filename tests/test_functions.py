"""Tests for parsing, money and validity expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from math import floor
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import money
from starloom.functions.parsing import safe_decimal, safe_integer, safe_timestamp
from starloom.functions.text import spelling_key
from starloom.functions.validity import is_valid_on
from tests.support import create_df, collect_rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
weights = st.integers(1, 10**6)


def assert_maps(spark, function, expected):
    input_df = create_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(collect_rows(input_df.select("text", function(F.col("text"))))) == expected
    )


def test_safe_timestamp_requires_valid_date_and_complete_time(spark):
    valid_inputs = ["2020-01-02 03:04:05", "2020-1-2 3:4:5", "  2020-01-02 03:04:05 "]
    invalid_inputs = [
        *(
            None,
            "",
            "2020-01-02",
            "2020-01-02 03:04",
            "2020-01-02T03:04:05",
            "02-01-2020 03:04:05",
        ),
        *("2020-01-02 03:04:05.1", "2020-01-02 03:04:05Z", "2020-01-02 03:04:05\n"),
        *("2020-01-02 03:04:5.", "2020-01-02 03:04:5Z", "2020-01-02 03:04:5\t"),
        *("2020-02-30 00:00:00", "2020-01-02 24:00:00", "2020-01-02 23:59:60"),
        *("2020-01-02  03:04:05", "0000-01-02 03:04:05", "+020-01-02 03:04:05"),
    ]
    parsed = dict.fromkeys(valid_inputs, datetime(2020, 1, 2, 3, 4, 5))
    assert_maps(spark, safe_timestamp, parsed | dict.fromkeys(invalid_inputs))


def test_safe_integer_requires_digits_within_64_bit_range(spark):
    parsed = {"3": 3, "03": 3, " +3 ": 3, "-9223372036854775808": -(2**63)}
    invalid_inputs = [
        None,
        "",
        "3.0",
        "1e2",
        "0x1F",
        "9223372036854775808",
        "3\t",
        "\u0663",
    ]
    assert_maps(spark, safe_integer, parsed | dict.fromkeys(invalid_inputs))


def test_safe_decimal_rounds_half_away_from_zero_to_nine_places(spark):
    parsed = {
        " 12.50 ": "12.5",
        "1.5e+01": "15",
        ".5": "0.5",
        "5.": "5",
        "0.0000000005": "0.000000001",
        "-0.0000000005": "-0.000000001",
        "0e99": "0",
        "1e-999999999": "0",
        "9" * 29: "9" * 29,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "12,50",
        "$5",
        "NaN",
        "Infinity",
        "1e",
        "1d",
        "1e29",
        "5\n",
        "1e9999",
    ]
    expected = {text: Decimal(value) for text, value in parsed.items()}
    assert_maps(spark, safe_decimal, expected | dict.fromkeys(invalid_inputs))


@few_examples
@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{1,20}(\.[0-9]{0,14})?", fullmatch=True), min_size=30
    )
)
def test_safe_decimal_matches_python_decimal(spark, texts):
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    expected = {
        text: context.quantize(Decimal(text), Decimal("1e-9")) for text in texts
    }
    assert_maps(spark, safe_decimal, expected)


def test_amount_arithmetic_preserves_nine_decimal_places(spark):
    amounts_df = create_df(
        spark, [(Decimal("1.000000001"),), (None,)], f"a {money.AMOUNT_TYPE}"
    )
    a = F.col("a")
    result_df = amounts_df.select(
        money.add_amounts(a, a), money.subtract_amounts(a, -a)
    )
    assert collect_rows(result_df) == [
        (None, None),
        (Decimal("2.000000002"), Decimal("2.000000002")),
    ]


def test_amount_arithmetic_is_exact_over_full_range(spark):
    rng, max_unscaled = Random(0), 10**38 - 1
    bounds = [10**digits for digits in (1, 9, 10, 20, 34, 37)] + [max_unscaled // 2]
    pairs = [
        (rng.randint(-a, a), rng.randint(-b, b)) for a in bounds * 9 for b in bounds
    ]
    pairs += [(10**37, 1), (max_unscaled, 0), (0, -max_unscaled), (1 - max_unscaled, 1)]
    pairs += [
        (threshold + n, 5 * threshold)
        for n in (-1, 0)
        for threshold in (10**37 + 1, -(10**37) - 1)
    ]
    amounts = [[Decimal(f"{unscaled}E-9") for unscaled in pair] for pair in pairs]
    a, b = F.col("a"), F.col("b")
    exprs = [money.add_amounts(a, b), money.subtract_amounts(a, b)]
    exprs += [money.is_below_percent(a, 20, b)]
    result_df = create_df(
        spark, amounts, f"a {money.AMOUNT_TYPE}, b {money.AMOUNT_TYPE}"
    ).select(a, b, *exprs)
    for a, b, *actual in (map(Fraction, row) for row in collect_rows(result_df)):
        assert actual == [a + b, a - b, 5 * a < b]


@few_examples
@given(
    st.lists(st.tuples(st.integers(-(10**24), 10**24), weights, weights), min_size=30)
)
def test_share_rounded_avoids_intermediate_rounding(spark, cases):
    edge_cases = [
        (1, 1, 2),
        (3, 1, 2),
        (10**9 - 1, 1, 2 * 10**9),
        (2**62, 1, 3),
        (10**24 + 1, 1, 2),
    ]
    edge_cases += [(10**20, 10**20, 10**20), (10**31 - 1, 10**33 + 1, 2 * 10**33 + 2)]
    edge_cases += [(10**31 - 1, 10**34 - 7, 10**34 + 3)]
    cases += [
        *edge_cases,
        *((-amount, part, whole) for amount, part, whole in edge_cases),
    ]
    schema = ", ".join(f"{name} decimal(38,0)" for name in ("amount", "part", "whole"))
    input_df = create_df(spark, [tuple(map(Decimal, case)) for case in cases], schema)
    for row in collect_rows(
        input_df.select("*", money.share_rounded(*map(F.col, input_df.columns)))
    ):
        amount, part, whole, share = map(int, row)
        magnitude = floor(Fraction(abs(amount) * part, whole) + Fraction(1, 2))
        assert share == (-magnitude if amount < 0 else magnitude)


def test_spelling_key_normalizes_only_case_accents_and_whitespace(spark):
    variants = ["São Bento", " SAO\t\nBENTO ", "sa\u0303o  bento"]
    other_cases = {"sao-bento": "sao-bento", "Søl": "søl", None: None}
    assert_maps(spark, spelling_key, dict.fromkeys(variants, "sao bento") | other_cases)


def test_open_ended_version_is_not_valid_before_start_date(spark):
    before, day, after = (date(2020, 1, n) for n in (1, 2, 3))
    matching = [(before, None), (day, None), (day, after)]
    non_matching = [
        (after, None),
        (before, day),
        (day, day),
        (None, None),
        (None, after),
    ]
    versions_df = create_df(
        spark, matching + non_matching, "valid_from date, valid_to date"
    )
    assert collect_rows(versions_df.filter(is_valid_on(F.lit(day)))) == matching
