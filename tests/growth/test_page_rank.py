"""Tests that PageRank iterations do not reshuffle item and basket IDs."""

from starloom.operators import baskets
from tests.growth.watching import SHUFFLE_EXCHANGE, capture_query_plans
from tests.support import assert_same_rows, collect_rows


def some_baskets(spark):
    basket_items = spark.range(60).selectExpr(
        "string(id div 3) AS bag", "string(id * id % 17) AS thing"
    )
    return baskets.Baskets(basket_items, "bag", "thing")


def test_iteration_does_not_shuffle_on_item_or_basket_ids(as_if_large, monkeypatch):
    plans = capture_query_plans(monkeypatch, baskets, "materialize")
    some_baskets(as_if_large).page_rank(2)
    last_iteration = plans[-1].partition("InMemoryRelation")[0]
    assert SHUFFLE_EXCHANGE in last_iteration
    assert not [
        name
        for name in ("item", "basket")
        if f"{SHUFFLE_EXCHANGE}({name}#" in last_iteration
    ]


def test_splitting_edges_does_not_change_scores(spark, monkeypatch):
    expected = collect_rows(some_baskets(spark).page_rank(2))
    monkeypatch.setattr(baskets, "_LINKS_PER_LANE", 3)
    assert_same_rows(collect_rows(some_baskets(spark).page_rank(2)), expected)
