"""Build `fact_sales`, and backfill or rekey it by purchase date partition."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.customers import (
    merge_staged_changes,
    rebuild_customers,
    stage_changes,
)
from starloom.operators.bitmaps import KeySet
from starloom.operators.dedupe import greatest_per_key
from starloom.operators.point_in_time import point_in_time_join
from starloom.operators.skew import NO_HOT_KEYS
from starloom.plans import silver
from starloom.plans.customers import Purchases
from starloom.plans.sales import build_sales_fact, with_version_start
from starloom.plans.shop import RawExportShop, Shop
from starloom.schemas import ITEMS, PERSON, SALE_DATE, SOURCES
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.tables import Watermarks, Table
from starloom.sources.warehouse import Warehouse


def rebuild_sales(
    warehouse: Warehouse, shop: Shop, marks: Watermarks | None = None
) -> Table:
    """Overwrite the fact table, looking up customer keys in the published dimension."""
    table = warehouse.gold("fact_sales")
    versions = warehouse.gold("dim_customers").read()
    fact = build_sales_fact(
        shop.purchases, versions, shop.clean_items, shop.catalogue, shop.payments
    )
    table.replace(fact, marks)
    return table


def rebuild_star(
    warehouse: Warehouse, shop: Shop, marks: Watermarks | None = None
) -> Table:
    """Rebuild the customer dimension, then rebuild and return the fact table."""
    rebuild_customers(warehouse, shop.purchases, marks)
    return rebuild_sales(warehouse, shop, marks)


def build_sales_for_orders(
    warehouse: Warehouse, shop: Shop, orders: DataFrame
) -> DataFrame:
    """Recompute all fact rows for the order ids in `orders`, using the published customer keys.

    Each source is filtered to those orders once, at scan time, to avoid shuffling it in full. The
    filtered sources are materialized so that Spark has size statistics for them.
    """
    order_ids = KeySet(orders, "order_id")

    def filter_by_order(df: DataFrame) -> DataFrame:
        return materialize(order_ids.rows_in(df))

    sources = shop.clean_orders, shop.clean_items, shop.payments
    matched_orders, items, payments = run_concurrently(
        warehouse.spark, filter_by_order, sources
    )
    customers, _ = KeySet(matched_orders, "customer_id").sift(shop.clean_customers)
    purchases = Purchases(matched_orders, customers)
    versions = warehouse.gold("dim_customers").read()
    return build_sales_fact(purchases, versions, items, shop.catalogue, payments)


@scratch_scope()
def backfill_sales(
    warehouse: Warehouse, shop: Shop, first_day: date, last_day: date
) -> Table:
    """Recompute the partitions from `first_day` to `last_day`, leaving all others untouched."""
    in_range = F.to_date("order_purchase_timestamp").between(first_day, last_day)
    # An order can appear under two purchase dates, and its totals cover both.
    fact = build_sales_for_orders(warehouse, shop, shop.clean_orders.filter(in_range))
    table = warehouse.gold("fact_sales")
    table.replace_partitions(
        fact.filter(F.col(SALE_DATE).between(first_day, last_day)),
        date_range(first_day, last_day),
    )
    return table


def date_range(first_day: date, last_day: date) -> list[date]:
    """Return every date from `first_day` to `last_day`, inclusive."""
    return [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]


def rekey_sales(warehouse: Warehouse) -> DataFrame:
    """Rekey the sales whose customer version now ends on or before their purchase date.

    This happens when a merge applies a late-arriving change that predates existing sales. Only the
    affected partitions are rewritten. Returns the rekeyed rows, with the start date and city of
    their old and new versions.
    """
    table = warehouse.gold("fact_sales")
    versions = warehouse.gold("dim_customers").read()
    key_mapping = materialize(_map_stale_keys(table.read(), versions))
    partitions = table.partitions_of(key_mapping)
    existing = table.read_partitions(partitions)
    joined = existing.join(key_mapping, ["customer_key", SALE_DATE], "left")
    if partitions:
        rekeyed = joined.withColumn(
            "customer_key", F.coalesce("new_key", "customer_key")
        )
        table.replace_partitions(rekeyed.select(*existing.columns), partitions)
    return joined.filter(F.col("new_key").isNotNull()).select(
        "order_id",
        "order_item_id",
        PERSON,
        SALE_DATE,
        "old_valid_from",
        "old_city",
        "new_valid_from",
        "new_city",
    )


def _map_stale_keys(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Map each stale (customer key, purchase date) pair to the version now valid on that date."""
    stale = (
        fact.select("customer_key", SALE_DATE)
        .join(versions, "customer_key")
        .filter(F.col(SALE_DATE) >= F.col("valid_to"))
        .withColumnsRenamed(
            {"valid_from": "old_valid_from", "customer_city": "old_city"}
        )
        .select("customer_key", SALE_DATE, PERSON, "old_valid_from", "old_city")
        .distinct()
    )
    candidates = versions.withColumnsRenamed(
        {"customer_key": "new_key", "customer_city": "new_city"}
    )
    # There is one row per customer and day, so the join has no hot keys.
    matched = point_in_time_join(stale, candidates, PERSON, SALE_DATE, hot=NO_HOT_KEYS)
    latest = greatest_per_key(
        matched, stale.columns, ["valid_from", "new_key", "new_city"]
    )
    return latest.withColumnRenamed("valid_from", "new_valid_from").drop("copies")


def read_published_sales(warehouse: Warehouse) -> DataFrame:
    """Read the published fact table, adding each customer's natural key and version start date."""
    fact = warehouse.gold("fact_sales")
    versions = warehouse.gold("dim_customers")
    return with_version_start(fact.read(), versions.read())


def get_or_build_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open `folder` as a warehouse if it has `fact_sales`, else build a temporary one from it."""
    warehouse = Warehouse(spark, folder)
    if not warehouse.gold("fact_sales").exists():
        warehouse = Warehouse.temporary(spark)
        rebuild_star(warehouse, RawExportShop(spark, folder))
    return warehouse


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the item-grain fact, partitioned by purchase date, with point-in-time customer keys."""
    warehouse = Warehouse.temporary(spark)
    rebuild_star(warehouse, RawExportShop(spark, folder))
    return read_published_sales(warehouse)


def fact_sales_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact from each source's latest row per key, so that `fact_id` is unique.

    Resent rows cause no join fan-out, corrections supersede the original rows, and orders canceled
    after delivery are excluded.
    """
    warehouse = Warehouse.temporary(spark)
    raw = RawExportShop(spark, folder).raw
    latest = run_concurrently(
        spark, lambda s: silver.get_latest_rows(raw(s), s), SOURCES
    )
    rebuild_star(warehouse, Shop(dict(zip(SOURCES, latest)).get))
    return read_published_sales(warehouse)


def fact_partition_backfill(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2023, 11, 1),
    last_day: date = date(2023, 11, 30),
) -> DataFrame:
    """Build the fact from items loaded by `last_day`, backfill the range, and aggregate by day."""
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    rebuild_star(warehouse, shop.loaded_before(last_day + timedelta(days=1), ITEMS))
    fact = backfill_sales(warehouse, shop, first_day, last_day).read()
    return fact.groupBy(SALE_DATE).agg(
        F.col(SALE_DATE).between(first_day, last_day).alias("backfilled"),
        F.count("*").alias("fact_rows"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("product_unit_price").alias("goods_value"),
        F.sum("freight_value").alias("freight_value"),
    )


def fact_rekey_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema, merge the staged customer changes, and return the rekeyed sales."""
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    rebuild_star(warehouse, shop)
    stage_changes(warehouse, shop.customer_changes)
    merge_staged_changes(warehouse)
    return rekey_sales(warehouse)
