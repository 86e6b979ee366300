"""Reports that rely on the fact table's layout: by purchase date, then by customer and product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.sales import date_range, get_or_build_warehouse
from starloom.operators.keys import key_range_filter
from starloom.operators.skew import semi_join, lookup
from starloom.plans.sales import get_product_categories
from starloom.plans.shop import open_shop
from starloom.schemas import PERSON, SALE_DATE
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse


def fact_date_range_sales(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2023, 11, 1),
    end_date: date = date(2023, 11, 30),
) -> DataFrame:
    """Return daily sales by category for a date range, reading only the matching partitions."""
    shop = open_shop(spark, folder)
    fact = get_or_build_warehouse(spark, folder).gold("fact_sales")
    sales = fact.read_partitions(date_range(start_date, end_date))
    return (
        lookup(sales, get_product_categories(shop.catalogue), "product_id")
        .groupBy(SALE_DATE, "category")
        .agg(
            F.count("*").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("product_unit_price").alias("goods_value"),
            F.sum("freight_value").alias("freight_value"),
        )
    )


def get_purchase_history(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Aggregate purchases by product for each of `customers`, across all their versions."""
    dimension = warehouse.gold("dim_customers")
    buckets = dimension.read_partitions(dimension.partitions_of(customers))
    versions = materialize(
        semi_join(buckets, customers, PERSON).select("customer_key", PERSON)
    )
    return (
        warehouse.gold("fact_sales")
        .read()
        .filter(key_range_filter(versions, "customer_key"))
        .join(versions, "customer_key")
        .groupBy(PERSON, "product_id")
        .agg(
            F.count("*").alias("units"),
            F.sum("product_unit_price").alias("goods_value"),
            F.min(SALE_DATE).alias("first_date"),
            F.max(SALE_DATE).alias("last_date"),
            F.count_distinct("customer_key").alias("version_count"),
        )
    )


def fact_customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the purchase history, across all versions, of customers with staged address changes."""
    shop = open_shop(spark, folder)
    return get_purchase_history(
        get_or_build_warehouse(spark, folder), shop.customer_changes
    )
