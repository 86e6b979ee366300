"""Recommend products to each customer using association rules and popularity."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.baskets import Baskets
from starloom.operators.keys import number_rows
from starloom.operators.skew import lookup
from starloom.plans.shop import open_shop
from starloom.schemas import PERSON, SALE_DATE
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize

# Added to a product's basket count, so a rule seen in 2 of 2 baskets does not get 100% confidence.
_SMOOTHING_BASKETS = 10
_RANKS_PER_ROW = 10_000
# Customers with up to this many products have few enough candidates to rank within a single row.
_FEW_PRODUCTS = 100


@dataclass(frozen=True)
class RuleLimits:
    """Rule pruning thresholds: maximum rules per product, minimum support and minimum confidence."""

    per_product: int = 20
    least_orders: int = 2
    least_confidence: float = 0.02


def mine_association_rules(sales: DataFrame, limits: RuleLimits) -> DataFrame:
    """Mine `bought` -> `product_id` association rules from orders, with their `confidence`.

    Orders of all sizes are included, and the number of rules is linear in the number of products.
    """
    baskets = Baskets(sales, "order_id", "product_id")
    cooccurrences = baskets.top_companions(limits.least_orders, limits.per_product)
    rules = cooccurrences.join(baskets.items, "item").select(
        F.col("item").alias("bought"),
        F.col("other").alias("product_id"),
        (F.col("shared") / (F.col("baskets") + _SMOOTHING_BASKETS)).alias("confidence"),
    )
    return rules.filter(F.col("confidence") >= limits.least_confidence)


def recommend(
    sales: DataFrame, count: int, limits: RuleLimits = RuleLimits()
) -> DataFrame:
    """Return each customer's top `count` products among those purchased only by other customers.

    A product's score is its share of all purchases plus the confidence of each rule linking one of
    the customer's products to it. A product with no matching rule can only qualify if it is among
    the `count` most popular that the customer has not purchased, so pruning the rest still gives
    the exact top-k over the full catalogue.
    """
    purchases = materialize(sales.select(PERSON, "product_id").distinct())
    popularity = number_rows(
        purchases.groupBy("product_id").agg(
            (F.count("*") / max(purchases.count(), 1)).alias("popularity")
        ),
        "place",
        [F.desc("popularity"), "product_id"],
    )
    rules = materialize(mine_association_rules(sales, limits))
    hot_keys = materialize(
        purchases.groupBy(PERSON).count().filter(F.col("count") > _FEW_PRODUCTS)
    )
    regular_df, skewed_df = (
        purchases.join(hot_keys, PERSON, how) for how in ("left_anti", "left_semi")
    )
    return _rank_with_arrays(regular_df, rules, popularity, count).union(
        _rank_with_rows(materialize(skewed_df), rules, popularity, count)
    )


def _rank_with_arrays(
    purchases: DataFrame, rules: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Rank candidates for customers with few products, using a single shuffle by customer.

    Popular products are the same for every customer, so they are broadcast after that shuffle.
    """
    candidate = F.struct("product_id", "confidence", "popularity")
    candidates = (
        rules.join(popularity, "product_id")
        .groupBy("bought")
        .agg(F.collect_list(candidate))
    )
    null_scores = (
        F.lit(None).cast("double").alias(name) for name in ("confidence", "popularity")
    )
    owned_marker = F.array(F.struct("product_id", *null_scores))
    is_owned = F.col("is_owned")

    def make_sort_key(product: Column, score: Column) -> Column:
        return F.struct((-score).alias("negated"), product.alias("product_id"))

    customers = (
        lookup(purchases, candidates.toDF("product_id", "offers"), "product_id")
        .repartition(get_shuffle_partitions(purchases.sparkSession), PERSON)
        .select(
            PERSON, F.inline(F.coalesce(F.concat(owned_marker, "offers"), owned_marker))
        )
        .groupBy(PERSON, "product_id")
        .agg(
            make_sort_key(
                F.col("product_id"), F.sum("confidence") + F.max("popularity")
            ).alias("scored"),
            F.bool_or(F.col("confidence").isNull()).alias("is_owned"),
        )
        .groupBy(PERSON)
        .agg(
            (F.count_if(is_owned).cast("int") + count).alias("depth"),
            F.collect_list("product_id").alias("seen"),
            F.collect_list(F.when(~is_owned, F.col("scored"))).alias("by_rule"),
        )
    )
    most_popular = popularity.filter(F.col("place") <= _FEW_PRODUCTS + count).agg(
        F.sort_array(
            F.collect_list(F.struct("place", "product_id", "popularity"))
        ).alias("leading")
    )
    unseen = F.filter(
        F.slice("leading", 1, "depth"),
        lambda x: ~F.array_contains("seen", x["product_id"]),
    )
    by_popularity = F.transform(
        unseen, lambda x: make_sort_key(x["product_id"], x["popularity"])
    )
    top_k = F.slice(F.sort_array(F.concat("by_rule", by_popularity)), 1, count)
    return (
        customers.crossJoin(F.broadcast(most_popular))
        .select(PERSON, F.posexplode(top_k).alias("before", "best"))
        .select(
            PERSON,
            (F.col("before") + 1).alias("product_rank"),
            "best.product_id",
            (-F.col("best.negated")).alias("score"),
        )
    )


def _rank_with_rows(
    purchases: DataFrame, rules: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Rank candidates for customers with any number of products, spreading the rows across tasks."""
    by_rule = purchases.withColumnRenamed("product_id", "bought").join(rules, "bought")
    by_popularity = _places_to_consider(purchases, count).join(popularity, "place")
    candidates = (
        by_rule.select(
            PERSON, "product_id", "confidence", F.lit(False).alias("is_owned")
        )
        .union(by_popularity.select(PERSON, "product_id", F.lit(0.0), F.lit(False)))
        .union(purchases.select(PERSON, "product_id", F.lit(0.0), F.lit(True)))
        .groupBy(PERSON, "product_id")
        .agg(
            F.sum("confidence").alias("confidence"),
            F.bool_or("is_owned").alias("is_owned"),
        )
        .filter(~F.col("is_owned"))
    )
    rank = F.row_number().over(
        Window.partitionBy(PERSON).orderBy(F.desc("score"), "product_id")
    )
    return (
        candidates.join(popularity, "product_id")
        .withColumn("score", F.col("confidence") + F.col("popularity"))
        .select(PERSON, rank.alias("product_rank"), "product_id", "score")
        .filter(F.col("product_rank") <= count)
    )


def _places_to_consider(purchases: DataFrame, count: int) -> DataFrame:
    """Generate popularity ranks per customer, from 1 to their number of products plus `count`."""
    last_rank = F.least(F.col("first") + _RANKS_PER_ROW - 1, "depth")
    return (
        purchases.groupBy(PERSON)
        .agg((F.count("*") + count).alias("depth"))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW)))
        )
        .repartition(PERSON, "first")
        .select(PERSON, F.explode(F.sequence("first", last_rank)).alias("place"))
    )


def product_recommendations(
    spark: SparkSession,
    folder: str,
    learned_before: date = date(2023, 7, 1),
    count: int = 10,
    limits: RuleLimits = RuleLimits(),
) -> DataFrame:
    """Recommend `count` new products per customer, using only sales before `learned_before`."""
    sales = (
        open_shop(spark, folder).sales(PERSON).filter(F.col(SALE_DATE) < learned_before)
    )
    return recommend(
        materialize(sales.select(PERSON, "order_id", "product_id")), count, limits
    )
