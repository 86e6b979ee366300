"""Exact co-occurrence metrics that avoid generating every item pair of a large basket.

A regular basket has at most `tile` items, so its pair count is a bounded multiple of its row count.
Large baskets are expanded only where necessary: each item's largest baskets are deferred, and their
contribution is computed with membership lookups instead. The remaining large-basket rows are paired
with a tiled join that spreads the work over many tasks.

Items are *equivalent* if they occur in exactly the same large baskets and have the same total
basket count. Unless the pairs themselves are requested, only the smallest item of each equivalence
class, its *leader*, is paired within large baskets.
"""

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.skew import find_hot_keys, lookup
from starloom.operators.totals import with_group_totals
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize

_LINKS_PER_LANE = 20_000


class Baskets:
    """Market basket analysis over distinct (basket, item) pairs. Pairs with a null are ignored."""

    def __init__(self, df: DataFrame, basket_col: str, item_col: str, tile: int = 64):
        self._tile = tile
        members = df.select(basket_col, item_col).toDF("basket", "item")
        self.members = materialize(members.dropna().distinct())
        self.sizes = materialize(
            self.members.groupBy("basket").agg(F.count("*").alias("size"))
        )
        self.items = self.members.groupBy("item").agg(F.count("*").alias("baskets"))

        large_baskets = self.sizes.filter(F.col("size") > tile)
        self._any_large = not large_baskets.isEmpty()
        self._large = self.members.join(large_baskets, "basket")
        self._ordinary = self.members
        if self._any_large:
            self._large = materialize(self._large)
            self._ordinary = self.members.join(large_baskets, "basket", "left_anti")

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return item pairs `a` < `b` that co-occur in at least `min_support` baskets.

        `shared` is the co-occurrence count; `baskets_a` and `baskets_b` are per-item basket counts.
        A frequent pair's smallest common basket cannot be among the `min_support - 1` largest of
        either item, so deferring those baskets never misses a pair.
        """
        frequent_items = materialize(self.items.filter(F.col("baskets") >= min_support))
        pairs = _generate_item_pairs(
            self._ordinary.join(frequent_items, "item", "left_semi")
        )
        if self._any_large:
            large_members = self._large.join(frequent_items, "item", "left_semi")
            deferred = _largest_baskets_per_item(large_members, min_support - 1)
            remaining = large_members.join(deferred, ["basket", "item"], "left_anti")
            pairs = pairs.union(
                self._tiled_pairs(remaining, remaining).filter(F.col("a") < F.col("b"))
            )
        pair_counts = pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
        if self._any_large:
            pair_counts = self._with_baskets_set_aside(
                pair_counts, deferred, min_support
            )
        return (
            pair_counts.filter(F.col("shared") >= min_support)
            .join(frequent_items.toDF("a", "baskets_a"), "a")
            .join(frequent_items.toDF("b", "baskets_b"), "b")
            .select("a", "b", "shared", "baskets_a", "baskets_b")
        )

    def spanning_links(self, min_support: int, is_strong: Column) -> DataFrame:
        """Return edges `a`, `b` with the same connected components as the strong `frequent_pairs`.

        `is_strong` is a predicate on a pair's counts that must stay true as `shared` increases. If
        large baskets alone make an edge between leaders strong, every item in their equivalence
        classes is also linked to its leader.
        """

        def filter_strong_pairs(pairs: DataFrame) -> DataFrame:
            for side in "ab":
                pairs = lookup(
                    pairs, self.items.toDF(side, f"baskets_{side}"), side, "inner"
                )
            return pairs.filter(is_strong).select("a", "b")

        edges = filter_strong_pairs(self._ordinary_pairs(min_support))
        if not self._any_large:
            return edges
        leader_edges = materialize(filter_strong_pairs(self._leader_pairs(min_support)))
        leaders = leader_edges.select(
            F.explode(F.array("a", "b")).alias("leader")
        ).distinct()
        member_edges = lookup(self._twins, leaders, "leader", "inner").select(
            "leader", "item"
        )
        return edges.union(leader_edges).union(member_edges)

    def top_companions(self, min_support: int, n: int) -> DataFrame:
        """Return each `item`'s top `n` `other` items in `frequent_pairs`, ranked by `shared`.

        Ties go to the smallest item, so only the first `n + 1` of an equivalence class can qualify.
        """
        candidates = _symmetrize_pairs(self._ordinary_pairs(min_support))
        if self._any_large:
            eligible_items = _top_n_per_key(self._twins, n + 1, "leader", "item")
            leader_candidates = (
                _symmetrize_pairs(self._leader_pairs(min_support))
                .distinct()
                .toDF("asking", "leader", "shared")
                .join(eligible_items, "leader")
                .selectExpr("asking AS leader", "item AS other", "shared")
            )
            top_per_leader = _top_n_per_key(
                leader_candidates, n + 1, "leader", F.desc("shared"), "other"
            )
            large_candidates = lookup(
                self._twins, top_per_leader, "leader", "inner"
            ).filter("item != other")
            candidates = (
                candidates.union(large_candidates.select(*candidates.columns))
                .groupBy("item", "other")
                .agg(F.max("shared").alias("shared"))
            )
        return _top_n_per_key(candidates, n, "item", F.desc("shared"), "other")

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (`neighbours`) of each `item` that has any.

        Every other item in an item's largest basket is a neighbour, so only the neighbours outside
        that basket need to be enumerated.
        """
        regular_pairs = _symmetrize_pairs(
            _generate_item_pairs(self._ordinary).distinct()
        )
        if not self._any_large:
            return regular_pairs.groupBy("item").agg(F.count("*").alias("neighbours"))
        leader_baskets = self._leaders_in_large
        item_classes = self._twins
        largest_baskets = _largest_baskets_per_item(leader_baskets, 1).select(
            "item", "basket"
        )
        remaining = leader_baskets.join(
            largest_baskets, ["basket", "item"], "left_anti"
        )

        def exclude_largest_basket(pairs: DataFrame) -> DataFrame:
            members = leader_baskets.select("basket", F.col("item").alias("b"))
            pairs_with_basket = pairs.join(
                largest_baskets.toDF("a", "basket"), "a", "left"
            )
            return pairs_with_basket.join(members, ["basket", "b"], "left_anti").drop(
                "basket"
            )

        extra_pairs = materialize(
            exclude_largest_basket(
                self._tiled_pairs(remaining, leader_baskets).distinct()
            )
        )
        large_counts = (
            largest_baskets.join(self.sizes, "basket")
            .selectExpr("item AS leader", "size - 1 AS found")
            .union(
                extra_pairs.join(
                    item_classes.withColumnRenamed("item", "b"), "b"
                ).select("a", "twins")
            )
            .groupBy("leader")
            .agg(F.sum("found").alias("found"))
        )
        for item_col, leader_col in (("item", "a"), ("other", "b")):
            regular_pairs = regular_pairs.join(
                item_classes.select("item", "leader").toDF(item_col, leader_col),
                item_col,
                "left",
            )
        regular_only = exclude_largest_basket(regular_pairs).join(
            extra_pairs, ["a", "b"], "left_anti"
        )
        return (
            lookup(item_classes, large_counts, "leader", "inner")
            .select("item", "found")
            .union(regular_only.select("item", F.lit(1)))
            .groupBy("item")
            .agg(F.sum("found").alias("neighbours"))
        )

    def page_rank(self, iterations: int, damping: float = 0.85) -> DataFrame:
        """Compute each `item`'s PageRank `score`, with edges weighted by co-occurrence count.

        Edges are never materialized. An item contributes an equal share of its score to each
        co-occurrence, and receives the sum of the contributions in its baskets, minus its own.
        Isolated items all have the same score and distribute it uniformly, so it is a scalar.

        Iterations use numeric ids in place of the original ids and keep the memberships partitioned
        by item throughout, so each iteration shuffles them only once, by basket.
        """
        row_id = F.monotonically_increasing_id()
        baskets = materialize(
            self.sizes.filter(F.col("size") > 1).withColumn("basket_no", row_id)
        )
        members = materialize(self.members.join(baskets, "basket").drop("basket"))
        hot_baskets = find_hot_keys(members, ["basket_no"])
        degree = F.sum(F.col("size") - 1).alias("links")
        linked_items = materialize(
            members.groupBy("item").agg(degree).withColumn("item_no", row_id)
        )
        num_items = max(self.items.count(), 1)
        num_isolated = num_items - linked_items.count()
        base_score = 1 / num_items
        scores = linked_items.select("item_no", F.lit(base_score).alias("score"))
        contrib = (F.col("score") / F.col("links")).alias("stake")
        incoming_score = F.sum(F.col("pot") - F.col("stake"))
        basket_aggs = {("basket_no",): {"pot": F.sum("stake")}}

        # Salt high-degree items so that no single row or task holds all of an item's baskets.
        num_salts = F.ceil(F.col("links") / _LINKS_PER_LANE)
        basket_lists = (
            members.join(linked_items, "item")
            .select(
                "item_no",
                "basket_no",
                F.pmod(F.xxhash64("basket_no"), num_salts).alias("lane"),
            )
            .repartition(
                get_shuffle_partitions(members.sparkSession), "item_no", "lane"
            )
            .groupBy("item_no", "lane")
            .agg(F.collect_list("basket_no").alias("baskets"))
            .persist(StorageLevel.DISK_ONLY)
        )
        try:
            basket_lists.count()
            for _ in range(iterations):
                base_score = (
                    1 - damping + damping * num_isolated * base_score
                ) / num_items
                salt = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane")
                item_contribs = scores.join(linked_items, "item_no").select(
                    "item_no", salt, contrib
                )
                basket_contribs = basket_lists.join(
                    item_contribs, ["item_no", "lane"]
                ).select("item_no", "stake", F.explode("baskets").alias("basket_no"))
                scores = materialize(
                    with_group_totals(basket_contribs, basket_aggs, hot_baskets)
                    .groupBy("item_no")
                    .agg((base_score + damping * incoming_score).alias("score"))
                )
        finally:
            basket_lists.unpersist()
        return self.items.join(
            linked_items.join(scores, "item_no"), "item", "left"
        ).select("item", F.coalesce("score", F.lit(base_score)).alias("score"))

    @cached_property
    def _twins(self) -> DataFrame:
        """The equivalence class of each `item` that occurs in a large basket.

        Includes the class `leader`, the class size (`twins`) and the number of `large` baskets.
        """
        digest = F.array(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2))
        )
        signatures = materialize(
            self._large.groupBy("item")
            .agg(digest.alias("digest"), F.count("*").alias("large"))
            .join(self.items, "item")
        )
        class_keys = ["digest", "large", "baskets"]
        classes = signatures.groupBy(class_keys).agg(
            F.min("item").alias("leader"), F.count("*").alias("twins")
        )
        return materialize(
            lookup(signatures, classes, class_keys).select(
                "item", "leader", "twins", "large"
            )
        )

    @cached_property
    def _leaders_in_large(self) -> DataFrame:
        """Large-basket memberships filtered to leaders, with `size` counting only the leaders."""
        leaders = self._twins.filter("item = leader")
        members = materialize(
            self._large.drop("size").join(leaders, "item", "left_semi")
        )
        sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
        return materialize(lookup(members, sizes, "basket"))

    def _leader_pairs(self, min_support: int) -> DataFrame:
        """Return leader pairs `a` <= `b` that share at least `min_support` large baskets."""
        leader_baskets = Baskets(self._leaders_in_large, "basket", "item", self._tile)
        self_pairs = self._twins.filter(
            (F.col("item") == F.col("leader")) & (F.col("large") >= min_support)
        )
        pairs = leader_baskets.frequent_pairs(min_support).select("a", "b", "shared")
        return pairs.union(self_pairs.select("item", "leader", "large"))

    def _ordinary_pairs(self, min_support: int) -> DataFrame:
        """Return the `frequent_pairs` found in a regular basket. `shared` includes large ones."""
        pairs = (
            _generate_item_pairs(self._ordinary)
            .groupBy("a", "b")
            .agg(F.count("*").alias("shared"))
        )
        if self._any_large:
            # For each pair, probe the large baskets of whichever leader has fewer of them.
            endpoints = self._twins.select("item", F.struct("large", "leader"))
            leaders = (
                F.least("end_a", "end_b")["leader"],
                F.greatest("end_a", "end_b")["leader"],
            )
            pairs = materialize(pairs)
            pairs_with_leaders = materialize(
                pairs.join(endpoints.toDF("a", "end_a"), "a")
                .join(endpoints.toDF("b", "end_b"), "b")
                .select("a", "b", leaders[0].alias("rarer"), leaders[1].alias("item"))
            )
            leader_counts = (
                pairs_with_leaders.select("rarer", "item")
                .distinct()
                .join(
                    self._leaders_in_large.withColumnRenamed("item", "rarer"), "rarer"
                )
                .join(self._leaders_in_large, ["basket", "item"], "left_semi")
                .groupBy("rarer", "item")
                .count()
            )
            large_counts = lookup(
                pairs_with_leaders, leader_counts, ["rarer", "item"], "inner"
            ).select("a", "b", "count")
            pairs = (
                pairs.union(large_counts)
                .groupBy("a", "b")
                .agg(F.sum("shared").alias("shared"))
            )
        return pairs.filter(F.col("shared") >= min_support)

    def _tiled_pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Pair each item `a` from `left` with each item `b` from `right` in the same large basket.

        Each tile is replicated per tile of the other side, so the join key includes both tile ids.
        """
        num_partitions = get_shuffle_partitions(left.sparkSession)
        num_tiles = F.ceil(F.col("size") / self._tile)
        join_keys = ["basket", "tile_a", "tile_b"]

        def build_tiles(members: DataFrame, side: str, other_side: str) -> DataFrame:
            return (
                members.withColumn(
                    f"tile_{side}", F.pmod(F.xxhash64("item"), num_tiles)
                )
                .repartition(num_partitions, "basket", f"tile_{side}")
                .groupBy("basket", "size", f"tile_{side}")
                .agg(F.collect_list("item").alias(side))
                .withColumn(
                    f"tile_{other_side}", F.explode(F.sequence(F.lit(0), num_tiles - 1))
                )
                .repartition(num_partitions, *join_keys)
            )

        return (
            build_tiles(left, "a", "b")
            .join(build_tiles(right, "b", "a"), join_keys)
            .select(F.explode("a").alias("a"), "b")
            .select("a", F.explode("b").alias("b"))
        )

    def _with_baskets_set_aside(
        self, pair_counts: DataFrame, deferred: DataFrame, min_support: int
    ) -> DataFrame:
        """Add to each pair's count the deferred baskets of either item that contain both items."""
        basket_lists = materialize(
            deferred.groupBy("item").agg(F.collect_list("basket"))
        )
        unchecked = F.array_union(
            *(F.coalesce(f"aside_{side}", F.array()) for side in "ab")
        )
        candidates = materialize(
            pair_counts.join(basket_lists.toDF("a", "aside_a"), "a", "left")
            .join(basket_lists.toDF("b", "aside_b"), "b", "left")
            .select("a", "b", "shared", unchecked.alias("unchecked"))
            .filter(F.col("shared") + F.size("unchecked") >= min_support)
        )
        confirmed = candidates.withColumn("basket", F.explode("unchecked"))
        for side in "ab":
            members = self._large.withColumnRenamed("item", side)
            confirmed = confirmed.join(members, ["basket", side], "left_semi")
        return (
            candidates.drop("unchecked")
            .union(confirmed.select("a", "b", F.lit(1)))
            .groupBy("a", "b")
            .agg(F.sum("shared").alias("shared"))
        )


def _generate_item_pairs(members: DataFrame) -> DataFrame:
    """Generate all item pairs `a` < `b` within each regular basket."""
    items = F.sort_array(F.collect_list("item"))
    subsequent_items: Column = F.slice("items", F.col("place") + 2, F.size("items"))
    return (
        members.groupBy("basket")
        .agg(items.alias("items"))
        .select("items", F.posexplode("items").alias("place", "a"))
        .select("a", F.explode(subsequent_items).alias("b"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    forward = F.struct(F.col("a").alias("item"), F.col("b").alias("other"))
    reverse = F.struct(F.col("b").alias("item"), F.col("a").alias("other"))
    return pairs.select(
        F.inline(F.array(forward, reverse)), *pairs.drop("a", "b").columns
    )


def _top_n_per_key(
    df: DataFrame, n: int, key: str, *order_by: Column | str
) -> DataFrame:
    """Return the first `n` rows per key. Spark pushes the limit down before the shuffle."""
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= n).drop("rank")


def _largest_baskets_per_item(members: DataFrame, n: int) -> DataFrame:
    """Return each item's `n` largest baskets."""
    return materialize(_top_n_per_key(members, n, "item", F.desc("size"), "basket"))
