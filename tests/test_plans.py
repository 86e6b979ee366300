"""Tests for query plans when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from starloom.jobs.customers import rebuild_customers
from starloom.jobs.sales import build_sales_for_orders
from starloom.operators.ordered import scan_groups
from starloom.operators.skew import lookup
from starloom.plans.shop import RawExportShop
from starloom.reports.products import top_products_by_category
from starloom.reports.revenue import revenue_by_city_at_purchase
from starloom.session import configure_session

# Lower the size thresholds so that a few megabytes simulate terabyte-scale data.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.shuffle.partitions": "32",
}
NUM_ROWS = 150_000


@pytest.fixture
def large(spark):
    session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(name, value)
    return configure_session(session)


@pytest.fixture
def skewed(large):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(-1)
    return large.range(0, NUM_ROWS, numPartitions=16).select(
        key.alias("key"), F.hash("id").alias("at")
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_rows(df):
    """Return the largest partition's row count, hashing all columns to prevent column pruning."""
    sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    return max(size for _, size, _ in sizes_df.collect())


def test_lookup_splits_hot_key_across_partitions(skewed):
    assert (
        get_max_partition_rows(lookup(skewed, skewed.groupBy("key").count(), "key"))
        < NUM_ROWS / 10
    )


def test_ordered_scan_splits_skewed_group_across_partitions(skewed):
    def add_row_numbers(groups):
        groups.add_running_sum("turn", F.lit(1))
        return groups.rows

    assert (
        get_max_partition_rows(scan_groups(skewed, ["key"], ["at"], add_row_numbers))
        < NUM_ROWS / 10
    )


def test_build_sales_for_orders_reads_only_materialized_source_subsets(
    spark, warehouse, exports
):
    shop = RawExportShop(spark, exports["small"])
    rebuild_customers(warehouse, shop.purchases)
    sales_df = build_sales_for_orders(
        warehouse, shop, shop.clean_orders.filter("order_id < '1'")
    )
    assert not [path for path in sales_df.inputFiles() if "raw_order" in path]


def test_revenue_by_city_reads_materialized_history(large, exports, capsys):
    assert "Window" not in get_query_plan(
        revenue_by_city_at_purchase(large, exports["small"]), capsys
    )


def test_sales_without_address_prunes_columns_and_skips_history_rebuild(
    large, exports, capsys
):
    plan = get_query_plan(RawExportShop(large, exports["small"]).sales(), capsys)
    assert "(order_status,delivered)" in plan
    for unexpected in (
        "Window",
        "customer_city",
        "shipping_limit_date",
        "payment_value",
    ):
        assert unexpected not in plan


def test_ranking_applies_group_limit_before_shuffle(large, exports, capsys):
    ranking_df = top_products_by_category(large, exports["small"])
    assert "row_number(), 10, Partial" in get_query_plan(ranking_df, capsys)
