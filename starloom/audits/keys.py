"""Check the primary and foreign key constraints that the sources do not enforce."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dedupe import all_not_null
from starloom.operators.frames import union_all
from starloom.plans.shop import open_shop
from starloom.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SOURCES,
    Source,
)

RELATIONSHIPS = (
    (ORDERS, CUSTOMERS, "customer_id"),
    (ORDERS, ITEMS, "order_id"),
    (ORDERS, PAYMENTS, "order_id"),
    (ITEMS, PRODUCTS, "product_id"),
)


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in Bronze. `variants` is 1 for exact duplicates, higher for conflicts."""
    shop = open_shop(spark, folder)

    def find_duplicate_keys(source: Source) -> DataFrame:
        first_key, second_key, *_ = *map(F.col, source.key), F.lit(None).cast("string")
        return (
            shop.raw(source)
            .filter(all_not_null(source.key))
            .groupBy(*source.columns)
            .count()
            .groupBy(first_key.alias("key_1"), second_key.alias("key_2"))
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
            .filter(F.col("row_count") > 1)
            .select(F.lit(source.raw_table).alias("table_name"), "*")
        )

    return union_all(map(find_duplicate_keys, SOURCES))


def orphan_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows an inner join would silently drop, per relationship and direction.

    Both sides are counted per key in one aggregation, which covers both directions without a join.
    """
    shop = open_shop(spark, folder)

    def build_stats(from_source: Source, to_source: Source, key: str) -> Column:
        row_count = F.col(from_source.name)
        is_orphan = F.col(key).isNotNull() & (F.col(to_source.name) == 0)

        def count_rows_where(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, row_count)), F.lit(0))

        return F.struct(
            F.lit(from_source.raw_table).alias("from_table"),
            F.lit(to_source.raw_table).alias("to_table"),
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(F.col(key).isNull()).alias("null_key_rows"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    def audit_relationship(left: Source, right: Source, key: str) -> DataFrame:
        sides = (left, right)
        return (
            union_all(
                shop.raw(s).select(key, F.lit(s.name).alias("side")) for s in sides
            )
            .groupBy(key)
            .agg(*(F.count_if(F.col("side") == s.name).alias(s.name) for s in sides))
            .agg(
                F.array(
                    build_stats(left, right, key), build_stats(right, left, key)
                ).alias("both")
            )
            .select(F.inline("both"))
        )

    return union_all(
        audit_relationship(*relationship) for relationship in RELATIONSHIPS
    )


def approx_best_sellers(
    spark: SparkSession, folder: str, min_share: float = 0.005
) -> DataFrame:
    """Find products with roughly `min_share` or more of all item rows, which cause join skew.

    A mergeable frequent-items sketch finds them in one pass without shuffling rows. Its error is
    under a tenth of `min_share`, so the threshold is lowered by that much to avoid false negatives.
    """
    max_items_tracked = round(40 / min_share)
    k = round(2 / min_share)
    top_products = F.expr(f"approx_top_k(product_id, {k}, {max_items_tracked})")
    return (
        open_shop(spark, folder)
        .raw(ITEMS)
        .filter(F.col("product_id").isNotNull())
        .agg(top_products.alias("top"), F.count("*").alias("total_units"))
        .select(F.inline("top").alias("product_id", "approx_units"), "total_units")
        .filter(F.col("approx_units") >= 0.9 * min_share * F.col("total_units"))
    )
