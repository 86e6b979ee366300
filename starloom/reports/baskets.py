"""Market basket analysis. A basket is the set of distinct products or categories in an order."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.baskets import Baskets
from starloom.operators.components import connected_components
from starloom.operators.skew import semi_join
from starloom.plans.shop import open_shop
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize


def _load_delivered_baskets(spark: SparkSession, folder: str) -> Baskets:
    """Load baskets for all delivered orders, including unpaid orders and uncatalogued products."""
    shop = open_shop(spark, folder)
    items = semi_join(shop.clean_items, shop.clean_orders, "order_id")
    return Baskets(items, "order_id", "product_id")


def product_pair_affinity(
    spark: SparkSession, folder: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs in at least `min_orders` sales orders, with lift and both confidences."""
    baskets = Baskets(open_shop(spark, folder).sales(), "order_id", "product_id")
    pair_orders = F.col("shared")
    orders_a = F.col("baskets_a")
    orders_b = F.col("baskets_b")
    return baskets.frequent_pairs(min_orders).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        pair_orders.alias("pair_orders"),
        orders_a.alias("orders_a"),
        orders_b.alias("orders_b"),
        (pair_orders / orders_a).alias("confidence_a_to_b"),
        (pair_orders / orders_b).alias("confidence_b_to_a"),
        (pair_orders / orders_a / orders_b * baskets.sizes.count()).alias("lift"),
    )


def product_families(
    spark: SparkSession, folder: str, min_orders: int = 2, min_jaccard_percent: int = 10
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products are connected if they share at least `min_orders` baskets and their Jaccard
    similarity is at least `min_jaccard_percent`. A family's ID is its smallest product ID.
    """
    baskets = _load_delivered_baskets(spark, folder)
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("shared")
    is_similar = F.col("shared") * 100 >= union_size * min_jaccard_percent
    edges = baskets.spanning_links(min_orders, is_similar)
    families = connected_components(baskets.items.select("item"), edges)
    return families.toDF("product_id", "family_id", "family_size")


def product_copurchase_rank(
    spark: SparkSession, folder: str, iterations: int = 10
) -> DataFrame:
    """Return each product's degree and PageRank in the co-purchase graph."""
    baskets = _load_delivered_baskets(spark, folder)
    return (
        baskets.page_rank(iterations)
        .join(baskets.neighbour_counts(), "item", "left")
        .fillna({"neighbours": 0})
        .select(F.col("item").alias("product_id"), "neighbours", "score")
    )


def frequent_category_sets(
    spark: SparkSession,
    folder: str,
    min_orders: int = 5,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Find frequent category itemsets in sales orders using parallel FP-growth."""
    sales = open_shop(spark, folder).sales()
    order_categories = materialize(sales.select("order_id", "category").distinct())
    total_orders = max(order_categories.select("order_id").distinct().count(), 1)
    min_count = max(min_orders, ceil(total_orders * min_support))

    # Infrequent categories cannot be in a frequent itemset. Pruning them means that the support
    # threshold bounds the basket size.
    frequent = (
        order_categories.groupBy("category").count().filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        semi_join(order_categories, frequent, "category")
        .groupBy("order_id")
        .agg(F.collect_list("category").alias("items"))
    )
    # FP-growth rounds its count threshold up, so subtract 0.5 to get exactly `min_count`.
    support = (min_count - 0.5) / max(baskets.count(), min_count)
    model = FPGrowth(
        minSupport=support, numPartitions=get_shuffle_partitions(spark)
    ).fit(baskets)
    return model.freqItemsets.select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        (F.col("freq") / total_orders).alias("support"),
    )
