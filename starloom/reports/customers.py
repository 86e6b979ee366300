"""How people buy. A person is a `customer_unique_id`, never the per-order `customer_id`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.money import null_to_zero
from starloom.operators.components import connected_components
from starloom.operators.quantiles import with_tiers
from starloom.operators.skew import lookup
from starloom.plans.customers import join_orders_to_customers
from starloom.plans.shop import Shop, open_shop
from starloom.reports.revenue import purchase_month
from starloom.schemas import CUSTOMERS, PERSON, SALE_DATE
from starloom.sources.scratch import materialize
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse


def compute_rfm_metrics(shop: Shop) -> DataFrame:
    """Compute `recency_days`, `order_count` and `spend` per customer from delivered orders."""
    customers = materialize(
        shop.delivered_orders(PERSON, "purchase_date")
        .groupBy(PERSON)
        .agg(
            F.max("purchase_date").alias("last_purchase"),
            F.count("*").alias("order_count"),
            null_to_zero(F.sum("goods_value")).alias("spend"),
        )
    )
    as_of_date = F.lit(customers.agg(F.max("last_purchase")).first()[0]).cast("date")
    recency = F.datediff(as_of_date, "last_purchase").alias("recency_days")
    return customers.select(PERSON, recency, "order_count", "spend")


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer's recency, frequency and spend from 1 to 5, relative to all customers."""
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend"),
    }
    return with_tiers(compute_rfm_metrics(open_shop(spark, folder)), metrics, tiers=5)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    monthly_activity = (
        open_shop(spark, folder)
        .delivered_orders(PERSON, "purchase_date")
        .groupBy(PERSON, purchase_month("purchase_date"))
        .agg(F.count("*").alias("orders"), F.sum("goods_value").alias("spend"))
        .withColumn(
            "cohort_month", F.min("purchase_month").over(Window.partitionBy(PERSON))
        )
    )
    offset = (
        F.months_between("purchase_month", "cohort_month")
        .cast("int")
        .alias("month_offset")
    )
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_activity.groupBy("cohort_month", offset)
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            null_to_zero(F.sum("spend")).alias("revenue"),
        )
        .select(
            "cohort_month",
            "month_offset",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "order_count",
            "revenue",
            (F.col("active_customers") / cohort_size).alias("retention"),
        )
    )


def publish_buyer_sketches(
    warehouse: Warehouse, shop: Shop, lg_config_k: int = 14
) -> Table:
    """Write a mergeable HyperLogLog sketch of the buyers for each month and state.

    The default `lg_config_k` of 14 gives a relative error of about 0.8%.
    """
    table = warehouse.gold("buyer_sketches")
    table.replace(
        join_orders_to_customers(shop.clean_orders, shop.clean_customers)
        .dropna(subset=[SALE_DATE, PERSON])
        .groupBy(purchase_month(), "customer_state")
        .agg(F.hll_sketch_agg(F.xxhash64(PERSON), lg_config_k).alias("buyers"))
    )
    return table


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers by month and state, by each alone, and overall."""
    level = F.lit(["month_state", "month", "state", "all"])[F.grouping_id().cast("int")]
    approx_buyers = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return (
        sketches.cube("purchase_month", "customer_state")
        .agg(level.alias("rollup_level"), approx_buyers.alias("approx_customers"))
        .select("rollup_level", "purchase_month", "customer_state", "approx_customers")
    )


def approx_active_customers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the buyer sketches and compute every rollup from them without rereading orders."""
    table = publish_buyer_sketches(
        Warehouse.for_results(spark, target), open_shop(spark, folder)
    )
    return roll_up_buyers(table.read())


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group unique customer IDs that share a `customer_id`, directly or transitively.

    Each group is identified by its smallest unique customer ID.
    """
    customers = (
        open_shop(spark, folder).raw(CUSTOMERS).filter(F.col(PERSON).isNotNull())
    )
    # Linking each unique ID to the smallest for its customer_id avoids generating all pairs.
    shared_ids = (
        customers.groupBy("customer_id")
        .agg(F.min(PERSON).alias("first"), F.max(PERSON).alias("last"))
        .filter(F.col("first") != F.col("last"))
    )
    edges = lookup(customers, shared_ids, "customer_id", "inner").select(
        PERSON, "first"
    )
    groups = connected_components(customers.select(PERSON).distinct(), edges)
    return groups.toDF(PERSON, "identity_id", "group_size")
