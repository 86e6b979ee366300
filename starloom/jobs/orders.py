"""Build order-grain tables that track the latest known state of each order."""

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.skew import find_hot_keys
from starloom.plans import silver
from starloom.plans.orders import allocate_payments, build_refund_fact
from starloom.plans.shop import RawExportShop, Shop, max_ingested_at, open_shop
from starloom.schemas import (
    CUSTOMERS,
    INGESTED_AT,
    ITEMS,
    LOADED_THROUGH,
    ORDERS,
    PAYMENTS,
)
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse


def _with_load_month(df: DataFrame) -> DataFrame:
    return df.withColumn("load_month", F.trunc(INGESTED_AT, "month"))


def _current_rows(latest_df: DataFrame) -> DataFrame:
    return _with_load_month(silver.delivered_orders(latest_df, INGESTED_AT))


def _get_batch_scopes(target_df: DataFrame, batches_df: DataFrame) -> list[Row]:
    """Return each batch's latest ingestion time and affected month partitions, oldest batch first.

    A batch affects its own load months and those in which its orders were previously last seen.
    """
    existing_df = target_df.join(batches_df, "order_id", "left_semi").select(
        "order_id", "load_month"
    )
    order_loads_df = _with_load_month(batches_df).unionByName(
        existing_df, allowMissingColumns=True
    )
    previous_month = F.lag("load_month").over(
        Window.partitionBy("order_id").orderBy("batch")
    )
    affected_months = F.array_union(
        F.collect_set("load_month"), F.collect_set("last_seen")
    )
    return sorted(
        order_loads_df.withColumn("last_seen", previous_month)
        .filter(F.col("batch").isNotNull())
        .groupBy("batch")
        .agg(max_ingested_at(), affected_months)
        .collect()
    )


@scratch_scope()
def upsert_orders(
    warehouse: Warehouse, raw_orders: DataFrame, period: str = "quarter"
) -> Table:
    """Upsert unprocessed loads into `current_orders`, with one commit per calendar `period`.

    An order is inserted or updated if its latest row in a batch is a valid delivered order, and
    deleted otherwise. The table is partitioned by load month, so a batch rewrites an earlier
    partition only if it contains one of the batch's orders.
    """
    table = warehouse.silver("current_orders")
    table.ensure(_current_rows(raw_orders).schema)
    if watermark := table.mark(LOADED_THROUGH):
        raw_orders = raw_orders.filter(F.col(INGESTED_AT) > watermark)
    raw_batches_df = raw_orders.withColumn("batch", F.trunc(INGESTED_AT, period))
    batches_df = materialize(silver.get_latest_rows(raw_batches_df, ORDERS, "batch"))
    for batch_start, batch_watermark, affected_months in _get_batch_scopes(
        table.read(), batches_df
    ):
        batch_df = batches_df.filter(F.col("batch") == batch_start)
        unchanged_df = table.read_partitions(affected_months).join(
            batch_df, "order_id", "left_anti"
        )
        merged_df = unchanged_df.unionByName(_current_rows(batch_df))
        table.replace_partitions(
            merged_df, affected_months, {LOADED_THROUGH: batch_watermark}
        )
    return table


def publish_order_fact(warehouse: Warehouse, shop: Shop) -> Table:
    """Overwrite `fact_orders`."""
    table = warehouse.gold("fact_orders")
    table.replace(shop.fact_orders)
    return table


def publish_refunds(warehouse: Warehouse, shop: Shop) -> Table:
    """Overwrite `fact_refunds` and its upstream Silver table `all_orders`, which covers all statuses."""
    orders_table = warehouse.silver("all_orders")
    refunds_table = warehouse.gold("fact_refunds")
    orders_table.replace(shop.latest(ORDERS))
    refunds_table.replace(
        build_refund_fact(
            orders_table.read(),
            shop.latest(CUSTOMERS),
            shop.latest(PAYMENTS),
            shop.clean_orders,
        )
    )
    return refunds_table


def orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert orders quarter by quarter and return those that are delivered as of their latest load."""
    table = upsert_orders(
        Warehouse.temporary(spark), RawExportShop(spark, folder).raw(ORDERS)
    )
    return table.read().drop("load_month")


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return one row per order of any status, with item, freight and payment totals."""
    return publish_order_fact(
        Warehouse.temporary(spark), RawExportShop(spark, folder)
    ).read()


def fact_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the refunds due on canceled and unavailable orders."""
    return publish_refunds(
        Warehouse.temporary(spark), RawExportShop(spark, folder)
    ).read()


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's payments across its items, exact to the cent."""
    shop = open_shop(spark, folder)
    hot_order_keys = find_hot_keys(shop.raw(ITEMS), ["order_id"])
    return allocate_payments(shop.latest(ITEMS), shop.latest(PAYMENTS), hot_order_keys)
