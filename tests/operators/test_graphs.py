"""Tests for co-occurrence metrics and connected components."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.models.recommendations import recommend
from starloom.operators.baskets import Baskets
from starloom.operators.components import connected_components
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture(scope="module")
def members():
    """Return (basket, item) pairs for many small baskets and a few large, overlapping ones.

    Includes items with identical basket membership and one item that never co-occurs with another.
    """
    rng = Random(5)
    sizes = [1, 2, 3, 4] * 20 + [6, 9, 12, 15, 20, 25, 40]
    sampled_rows = [
        (n, item)
        for n, size in enumerate(sizes)
        for item in rng.sample(range(45), size)
    ]
    equivalent_item_rows = [
        (n, item) for item in range(50, 62) for n in range(83 + item % 3, 87)
    ]
    return [
        *sampled_rows,
        *sampled_rows[::7],
        *equivalent_item_rows,
        (0, 50),
        (0, 53),
        (4, 51),
        (4, 52),
        (-1, 99),
    ]


@pytest.fixture(scope="module")
def baskets(spark, members):
    df = create_df(spark, [*members, (None, 1), (1, None)], "basket int, item int")
    return Baskets(df, "basket", "item", tile=4)


@pytest.mark.parametrize("at_least", [1, 3])
def test_frequent_pair_counts_include_pruned_baskets(baskets, members, at_least):
    basket_counts = Counter(item for _, item in set(members))
    expected = (
        (a, b, pair_count, basket_counts[a], basket_counts[b])
        for (a, b), pair_count in brute_force.count_cooccurrences(members).items()
        if a < b and pair_count >= at_least
    )
    assert_same_rows(collect_rows(baskets.frequent_pairs(at_least)), expected)


def test_neighbour_counts_deduplicate_across_baskets(baskets, members):
    expected = Counter(a for a, _ in brute_force.count_cooccurrences(members))
    assert_same_rows(collect_rows(baskets.neighbour_counts()), expected.items())


@pytest.mark.parametrize("at_least, percent", [(1, 70), (2, 45)])
def test_spanning_links_preserve_connected_components(
    baskets, members, at_least, percent
):
    def find_components(edges):
        components = {item: {item} for _, item in members}
        for a, b in edges:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
        return components

    basket_counts = Counter(item for _, item in set(members))
    strong_edges = [
        (a, b)
        for (a, b), pair_count in brute_force.count_cooccurrences(members).items()
        if pair_count >= at_least
        and 100 * pair_count
        >= percent * (basket_counts[a] + basket_counts[b] - pair_count)
    ]
    meets_jaccard_threshold = F.expr(
        f"100 * shared >= {percent} * (baskets_a + baskets_b - shared)"
    )
    assert find_components(
        collect_rows(baskets.spanning_links(at_least, meets_jaccard_threshold))
    ) == find_components(strong_edges)


def test_top_cooccurring_items_match_brute_force(baskets, members):
    pairs = brute_force.count_cooccurrences(members).items()
    candidates = brute_force.group_by_key(
        (a, (-pair_count, b)) for (a, b), pair_count in pairs if pair_count >= 2
    )
    expected = (
        (a, b, -neg_count)
        for a in candidates
        for neg_count, b in sorted(candidates[a])[:2]
    )
    assert_same_rows(collect_rows(baskets.top_companions(2, 2)), expected)


def test_large_identical_baskets_avoid_pair_explosion(spark, monkeypatch):
    def checked_tiled_pairs(self, left, right):
        assert right.count() < 10
        return original_tiled_pairs(self, left, right)

    original_tiled_pairs = Baskets._tiled_pairs
    size = 20_000
    monkeypatch.setattr(Baskets, "_tiled_pairs", checked_tiled_pairs)
    sales_df = spark.range(2 * size + 1).selectExpr(
        f"id div {size} AS order_id",
        f"id % {size} AS product_id",
        "order_id AS customer_unique_id",
    )
    large_baskets = Baskets(sales_df, "order_id", "product_id")
    assert collect_rows(large_baskets.neighbour_counts()) == [
        (item, size - 1) for item in range(size)
    ]
    edges_df = large_baskets.spanning_links(2, F.lit(True))
    assert edges_df.count() < 2 * size
    components_df = connected_components(large_baskets.items.select("item"), edges_df)
    assert collect_rows(components_df) == [(item, 0, size) for item in range(size)]
    recommendations = collect_rows(
        recommend(sales_df, 3), "customer_unique_id", "product_id"
    )
    assert recommendations == [(2, 1), (2, 2), (2, 3)]


def test_tiled_pairs_distribute_single_basket_across_partitions(spark, baskets):
    basket_df = spark.range(200).selectExpr("0 AS basket", "id AS item", "200L AS size")
    partition_counts_df = (
        baskets._tiled_pairs(basket_df, basket_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 200**2
    assert max(counts) < sum(counts) / 4


def test_page_rank_matches_brute_force(baskets, members):
    assert_same_rows(
        collect_rows(baskets.page_rank(3)), brute_force.page_rank(members, 3).items()
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = Random(6).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((399, leaf) for leaf in range(300, 400)),
        (400, 400),
        (401, None),
    ]
    components_df = connected_components(
        spark.range(402), create_df(spark, edges, "a long, b long"), links_per_task=40
    )
    expected_groups = [range(300), range(300, 400), [400], [401]]
    assert collect_rows(components_df) == [
        (node, group[0], len(group)) for group in expected_groups for node in group
    ]
