"""Tests that deduplication ranks only rows with potentially duplicate keys."""

from starloom.operators import dedupe
from tests.growth.watching import SHUFFLE_EXCHANGE, capture_dataframes, get_query_plan
from tests.support import collect_rows


def test_rows_with_unique_keys_are_not_shuffled(as_if_large, monkeypatch):
    df = as_if_large.range(20_000).selectExpr(
        "id % 19500 AS key", "nullif(id % 7, 0) AS value"
    )
    expected = collect_rows(dedupe.greatest_per_key(df, ["key"], ["value"]))
    ranking_inputs = capture_dataframes(monkeypatch, dedupe, "greatest_per_key")
    deduplicated = dedupe.resolve_duplicate_keys(df, ["key"], ["value"])
    assert SHUFFLE_EXCHANGE not in get_query_plan(deduplicated)
    assert collect_rows(deduplicated) == expected
    assert 1_000 <= ranking_inputs[0].count() < 2_000
