"""Monitor nightly loads for volume anomalies and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.money import safe_divide
from starloom.operators.calendar import forward_fill
from starloom.operators.frames import union_all
from starloom.operators.skew import lookup
from starloom.plans import silver
from starloom.plans.shop import Shop, open_shop
from starloom.schemas import (
    INGESTED_AT,
    ITEMS,
    NIGHTLY_SOURCES,
    ORDERS,
    PAYMENTS,
    Source,
)


def _ingested_rows(shop: Shop, sources: tuple[Source, ...], *columns: str) -> DataFrame:
    load_date = F.to_date(INGESTED_AT).alias("load_date")
    return union_all(
        shop.raw(s).select(F.lit(s.raw_table).alias("table_name"), load_date, *columns)
        for s in sources
    )


def load_volume_monitor(
    spark: SparkSession, folder: str, baseline_days: int = 28
) -> DataFrame:
    """Count daily rows per table; flag loads missing, under half or over twice the recent mean."""
    loads = (
        _ingested_rows(open_shop(spark, folder), NIGHTLY_SOURCES)
        .groupBy("table_name", F.col("load_date").alias("last_load"))
        .count()
    )
    row_count = F.when(
        F.col("load_date") == F.col("last_load"), F.col("count")
    ).otherwise(0)
    calendar = forward_fill(loads, ["table_name"], "last_load", "load_date")
    daily_counts = calendar.withColumn("row_count", row_count)

    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(-baseline_days, -1)
    )
    baseline_total = F.when(
        F.count("*").over(baseline_window) == baseline_days,
        F.sum("row_count").over(baseline_window),
    )
    # Comparing sums rather than means keeps the thresholds exact.
    projected_total = F.col("row_count") * baseline_days
    flag = (
        F.when(baseline_total.isNull(), "no_baseline")
        .when((projected_total == 0) & (baseline_total > 0), "missing")
        .when(projected_total * 2 < baseline_total, "low")
        .when(projected_total > baseline_total * 2, "high")
        .otherwise("ok")
    )
    baseline = (baseline_total / baseline_days).alias("baseline")
    return daily_counts.select(
        "table_name", "load_date", "row_count", baseline, flag.alias("flag")
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count each table's rows by the lag in days between purchase and ingestion.

    The cumulative share indicates the lookback window an incremental load or a stream needs.
    """
    shop = open_shop(spark, folder)
    purchase_dates = (
        silver.parse_columns(shop.raw(ORDERS), ORDERS)
        .groupBy("order_id")
        .agg(F.to_date(F.min("order_purchase_timestamp")).alias("purchase_date"))
    )
    lag_counts = (
        lookup(
            _ingested_rows(shop, (ORDERS, ITEMS, PAYMENTS), "order_id"),
            purchase_dates,
            "order_id",
        )
        .groupBy(
            "table_name", F.datediff("load_date", "purchase_date").alias("lag_days")
        )
        .agg(F.count("*").alias("row_count"))
    )
    known_lag_count = F.sum(F.when(F.col("lag_days").isNotNull(), F.col("row_count")))
    table_window = Window.partitionBy("table_name")
    share = safe_divide(
        known_lag_count.over(table_window.orderBy("lag_days")),
        known_lag_count.over(table_window),
    )
    return lag_counts.withColumn("cumulative_share", share)
