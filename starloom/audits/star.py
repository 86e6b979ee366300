"""Reconcile the star schema with its source rows."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import add_amounts, subtract_amounts
from starloom.operators.frames import union_all
from starloom.operators.history import find_history_violations
from starloom.operators.merge import classify_changes, merge_batch
from starloom.operators.skew import lookup
from starloom.plans.customers import join_orders_to_customers
from starloom.plans.shop import open_shop
from starloom.schemas import CUSTOMER_DIMENSION, CUSTOMERS, ORDERS, PERSON

# Reasons an item can be excluded from the fact table, in order of precedence.
_DROP_REASONS = (
    "no_order",
    "order_filtered",
    "no_customer",
    "no_version",
    "no_product",
    "no_payment",
)


def grain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose fact row count differs from their item count (row loss or fan-out)."""
    shop = open_shop(spark, folder)
    is_fact = F.col("is_fact")
    item_count = F.col("item_rows")
    fact_count = F.col("fact_rows")
    return (
        shop.clean_items.select("order_id", F.lit(False).alias("is_fact"))
        .union(shop.sales().select("order_id", F.lit(True)))
        .groupBy("order_id")
        .agg(
            F.count_if(~is_fact).alias("item_rows"),
            F.count_if(is_fact).alias("fact_rows"),
        )
        .filter(item_count != fact_count)
        .withColumn(
            "finding", F.when(fact_count < item_count, "lost").otherwise("multiplied")
        )
    )


def fact_loss_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Total items, orders and value by the first filter or join that drops them from the fact."""
    shop = open_shop(spark, folder)
    passing_orders = {
        "no_order": shop.raw(ORDERS),
        "order_filtered": shop.clean_orders,
        "no_customer": join_orders_to_customers(
            shop.clean_orders, shop.clean_customers
        ),
        "no_version": shop.versioned_purchases(),
        "no_payment": shop.payments,
    }
    passed_checks = union_all(
        orders.select("order_id", F.lit(name).alias("hurdle"))
        for name, orders in passing_orders.items()
    )
    order_flags = passed_checks.groupBy("order_id").agg(
        *(
            F.max(F.when(F.col("hurdle") == name, True)).alias(name)
            for name in passing_orders
        )
    )
    product_flags = (
        shop.catalogue.select("product_id")
        .distinct()
        .withColumn("no_product", F.lit(True))
    )
    outcome = F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in _DROP_REASONS), F.lit("kept")
    )
    return (
        lookup(
            lookup(shop.clean_items, product_flags, "product_id"),
            order_flags,
            "order_id",
        )
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.count("*").alias("item_rows"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("price").alias("goods_value"),
        )
    )


def payment_reconciliation(
    spark: SparkSession, folder: str, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find orders whose payments do not match their goods plus freight, or cannot be compared."""
    billed_value = add_amounts(F.col("goods_value"), F.col("freight_value"))
    difference = F.col("difference")
    finding = (
        F.when(F.col("item_count") == 0, "no_items")
        .when(F.col("payment_count") == 0, "no_payment")
        .when(difference.isNull(), "unknown_amount")
        .when(difference > tolerance, "overpaid")
        .when(difference < -tolerance, "underpaid")
    )
    return (
        open_shop(spark, folder)
        .fact_orders.withColumn("billed_value", billed_value)
        .withColumn(
            "difference", subtract_amounts(F.col("paid_value"), F.col("billed_value"))
        )
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
        .select(
            "order_id",
            "order_status",
            "billed_value",
            "paid_value",
            "difference",
            "finding",
        )
    )


def multi_city_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers recorded in multiple cities, whom a Type 1 dimension would misattribute."""
    return (
        open_shop(spark, folder)
        .raw(CUSTOMERS)
        .filter(F.col(PERSON).isNotNull())
        .groupBy(PERSON)
        .agg(
            F.count_distinct("customer_city").alias("city_count"),
            F.count("*").alias("record_count"),
        )
        .filter(F.col("city_count") > 1)
    )


def classify_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the customer merge and report the action for each distinct staged row."""
    shop = open_shop(spark, folder)
    return classify_changes(
        shop.customer_versions, shop.customer_changes, CUSTOMER_DIMENSION
    )


def scd2_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose SCD2 history would be invalid if back-dated changes were merged."""
    shop = open_shop(spark, folder)
    merge_result = merge_batch(
        shop.customer_versions,
        shop.customer_changes,
        CUSTOMER_DIMENSION,
        allow_back_dated=True,
    )
    return find_history_violations(
        merge_result.existing.unionByName(merge_result.opened), PERSON
    )
