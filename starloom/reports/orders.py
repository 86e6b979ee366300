"""Order delivery and payment reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import null_to_zero, safe_divide
from starloom.operators.calendar import Stock, forward_fill, stock_levels
from starloom.operators.ordered import WholeGroups
from starloom.operators.point_in_time import point_in_time_join
from starloom.operators.quantiles import histogram_percentiles
from starloom.operators.skew import lookup
from starloom.plans.shop import open_shop
from starloom.reports.revenue import purchase_month
from starloom.schemas import CUSTOMERS, ORDERS, PERSON, SALE_DATE, UNKNOWN
from starloom.sources.scratch import materialize


def orders_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Join every order, regardless of status, to the customer version valid on its purchase date.

    Unmatched orders are kept, with the reason in `outcome`.
    """
    shop = open_shop(spark, folder)
    customer_orders = lookup(shop.latest(ORDERS), shop.latest(CUSTOMERS), "customer_id")
    purchase_date = F.to_date("order_purchase_timestamp").alias(SALE_DATE)
    orders = materialize(
        customer_orders.select("order_id", "order_status", PERSON, purchase_date)
    )
    versions = shop.customer_versions.select(
        PERSON, "valid_from", "valid_to", "customer_city", "customer_state"
    )
    outcome = (
        F.when(F.col(PERSON).isNull(), "no_person")
        .when(F.col(SALE_DATE).isNull(), "no_date")
        .when(F.col("valid_from").isNull(), "no_version")
        .otherwise("matched")
    )
    joined = point_in_time_join(orders, versions, PERSON, SALE_DATE, "left")
    return joined.withColumn("outcome", outcome)


def orders_in_transit(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily snapshots of in-transit orders by state: count, overdue count and total value."""
    orders = open_shop(spark, folder).delivered_orders(
        "purchase_date", "delivered_date"
    )
    purchase_date = F.col("purchase_date")
    delivered_date = F.col("delivered_date")
    day_after_estimate = F.date_add("estimated_date", 1)
    overdue_from = F.when(
        day_after_estimate.isNotNull(), F.greatest(purchase_date, day_after_estimate)
    )
    measures = {
        "open_orders": Stock(purchase_date, delivered_date, F.lit(1)),
        "overdue_orders": Stock(overdue_from, delivered_date, F.lit(1)),
        "open_value": Stock(purchase_date, delivered_date, null_to_zero("goods_value")),
    }
    running_totals = stock_levels(orders, ["customer_state"], measures)
    return (
        forward_fill(running_totals, ["customer_state"], "since", "snapshot_date")
        .filter(F.col("open_orders") > 0)
        .select("snapshot_date", "customer_state", *measures)
    )


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Report delivery days (mean and exact percentiles) and late deliveries by month and state."""
    group_cols = ["purchase_month", "customer_state"]
    delivery_days = F.datediff("delivered_date", "purchase_date").alias("days")
    counts = (
        open_shop(spark, folder)
        .delivered_orders("purchase_date", "delivered_date")
        .groupBy(purchase_month("purchase_date"), "customer_state", delivery_days)
        .agg(
            F.count("*").alias("count"),
            F.count("estimated_date").alias("promised"),
            F.count_if(F.col("delivered_date") > F.col("estimated_date")).alias("late"),
        )
        .filter(F.col("days") >= 0)
    )
    histogram = WholeGroups(counts, group_cols, ["days"])
    percentiles = histogram_percentiles(
        histogram, "days", {"median_days": 50, "p90_days": 90}
    )
    return histogram.rows.groupBy(*group_cols).agg(
        F.sum("count").alias("order_count"),
        safe_divide(F.sum(F.col("days") * F.col("count")), F.sum("count")).alias(
            "mean_days"
        ),
        *percentiles,
        F.sum("late").alias("late_orders"),
        safe_divide(F.sum("late"), F.sum("promised")).alias("late_share"),
    )


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delivered orders by month and set of payment methods, counting each order once."""
    shop = open_shop(spark, folder)
    methods = F.sort_array(F.collect_set(F.coalesce("payment_type", F.lit(UNKNOWN))))
    order_payments = shop.payments.groupBy("order_id").agg(
        F.array_join(methods, "+").alias("methods"),
        F.count("*").alias("payments"),
        F.sum("payment_value").alias("paid"),
        F.sum("payment_installments").alias("instalments"),
    )
    first_purchase = F.min("order_purchase_timestamp").alias("purchased_at")
    orders = shop.clean_orders.groupBy("order_id").agg(first_purchase)
    return (
        order_payments.join(orders, "order_id")
        .groupBy(purchase_month("purchased_at"), "methods")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("payments").alias("payment_count"),
            F.sum("paid").alias("paid_value"),
            F.avg("instalments").alias("mean_installments"),
        )
    )
