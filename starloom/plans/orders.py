"""Fact tables that count each order, item and payment once, in its latest loaded state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import add_amounts, from_cents, null_to_zero, to_cents
from starloom.operators.skew import HotKeys, lookup
from starloom.operators.totals import allocate
from starloom.schemas import PERSON

REFUNDED_STATUSES = ("canceled", "unavailable")


def _aggregate_payments(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"), F.sum("payment_value").alias("paid_value")
    )


def build_order_fact(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the order fact: one row per order of any status, with fully additive measures."""
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.sum("price").alias("goods_value"),
        F.sum("freight_value").alias("freight_value"),
    )
    orders_with_totals = orders.join(item_totals, "order_id", "left").join(
        _aggregate_payments(payments), "order_id", "left"
    )
    return lookup(orders_with_totals, customers, "customer_id").select(
        "order_id",
        "order_status",
        PERSON,
        "customer_state",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.to_date("order_delivered_customer_date").alias("delivered_date"),
        F.to_date("order_estimated_delivery_date").alias("estimated_date"),
        F.coalesce("item_count", F.lit(0)).alias("item_count"),
        "goods_value",
        "freight_value",
        F.coalesce("payment_count", F.lit(0)).alias("payment_count"),
        "paid_value",
    )


def build_refund_fact(
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    delivered_orders: DataFrame,
) -> DataFrame:
    """Build the refund fact: amounts owed on paid orders that are now canceled or unavailable.

    `was_delivered` flags orders that are also in `delivered_orders` and may still count as sales.
    """
    refunds_df = orders.filter(F.col("order_status").isin(*REFUNDED_STATUSES)).join(
        _aggregate_payments(payments), "order_id"
    )
    delivered_ids = delivered_orders.select(
        "order_id", F.lit(True).alias("sold")
    ).distinct()
    return lookup(
        refunds_df.join(delivered_ids, "order_id", "left"), customers, "customer_id"
    ).select(
        "order_id",
        "order_status",
        PERSON,
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.col("paid_value").alias("refund_value"),
        F.col("sold").isNotNull().alias("was_delivered"),
    )


def allocate_payments(
    items: DataFrame, payments: DataFrame, hot_orders: HotKeys
) -> DataFrame:
    """Allocate each order's payments to its items, weighted by price plus freight, to the cent."""
    payment_totals = _aggregate_payments(payments).filter(
        F.col("paid_value").isNotNull()
    )
    billed_cents = to_cents(
        add_amounts(null_to_zero("price"), null_to_zero("freight_value"))
    )
    id_cols = ["order_id", "order_item_id", "product_id"]
    weighted_df = lookup(items, payment_totals, "order_id", "inner").select(
        *id_cols,
        to_cents(F.col("paid_value")).alias("paid"),
        F.greatest(billed_cents, F.lit(0)).alias("weight"),
    )
    allocated_df = allocate(
        weighted_df,
        ["order_id"],
        ["order_item_id"],
        "paid",
        "weight",
        name="cents",
        hot=hot_orders,
    )
    return allocated_df.select(
        *id_cols, from_cents(F.col("cents")).alias("allocated_value")
    )
