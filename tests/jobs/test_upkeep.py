"""Tests of merges, incremental loads and repairs, including failure recovery and idempotency."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.audits.integrity import count_rule_violations, star_integrity_audit
from starloom.jobs import customers, products
from starloom.jobs.increments import extend_silver, load_increment
from starloom.jobs.orders import upsert_orders
from starloom.jobs.sales import backfill_sales, rekey_sales
from starloom.jobs.sampling import customer_consistent_sample
from starloom.jobs.silver import publish_latest_rows, publish_silver
from starloom.plans.shop import PublishedShop, Shop
from starloom.reports.stored_fact import get_purchase_history
from starloom.schemas import (
    CUSTOMER_CHANGES_SCHEMA,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SOURCES,
)
from starloom.sources.warehouse import Warehouse
from tests.jobs.faults import stopping_at
from tests.support import create_df, collect_rows

ADDRESS_CHANGE_DATE = date(2018, 9, 1)
LATE_LINEAGE = datetime(2999, 1, 1), "late.csv"
LATE_ROWS = {
    ORDERS: [
        ("o8", "c8", "delivered", "2018-02-01 09:00:00", "2018-02-05 09:00:00", None)
    ],
    CUSTOMERS: [("c8", "u1", "03000", "gamma", "CC")],
    ITEMS: [("o4", "2", "p4", None, "1", "1")],
    PAYMENTS: [("o7", "1", "card", "1", "6")],
}


def make_late_df(spark, source, records):
    return create_df(
        spark, [(*record, *LATE_LINEAGE) for record in records], source.raw_schema
    )


def with_late_rows(warehouse, late_rows=LATE_ROWS):
    read_raw = PublishedShop(warehouse).raw
    return Shop(
        lambda s: read_raw(s).unionByName(
            make_late_df(warehouse.spark, s, late_rows.get(s, []))
        )
    )


def stage(warehouse, *changes):
    customers.stage_changes(
        warehouse, create_df(warehouse.spark, changes, CUSTOMER_CHANGES_SCHEMA)
    )


def sales(warehouse):
    fact_df = warehouse.gold("fact_sales").read()
    return collect_rows(fact_df, "fact_id", "customer_key", "order_total_sale")


def get_violation_counts(report_df):
    return dict(collect_rows(report_df.filter("violating_rows > 0")))


def test_merge_is_atomic_and_idempotent(refreshed):
    dimension = refreshed.gold("dim_customers")
    rows_before = collect_rows(dimension.read())
    stage(
        refreshed,
        ("u1", "04000", "delta", "DD", ADDRESS_CHANGE_DATE),
        (None, "1", "a", "A", ADDRESS_CHANGE_DATE),
    )
    stage(
        refreshed,
        ("u3", "02000", "beta", "BB", ADDRESS_CHANGE_DATE),
        ("u4", "5", "e", "E", ADDRESS_CHANGE_DATE),
    )
    with stopping_at("dim_customers") as exc_info:
        customers.merge_staged_changes(refreshed)
    assert (exc_info.type, type(exc_info.value.__cause__)) == (
        customers.MergeFailed,
        OSError,
    )
    assert collect_rows(dimension.read()) == rows_before

    for _ in range(2):
        assert collect_rows(customers.merge_staged_changes(refreshed).read()) == [
            *rows_before[:2],
            (*rows_before[2][:6], ADDRESS_CHANGE_DATE, False),
            rows_before[3],
            (5, "u1", "04000", "delta", "DD", ADDRESS_CHANGE_DATE, None, True),
            (6, "u4", "5", "e", "E", ADDRESS_CHANGE_DATE, None, True),
        ]
        assert collect_rows(
            refreshed.quarantine("refused_changes").read(), "reason"
        ) == [("null_key",)]


def test_merge_rewrites_only_buckets_of_changed_customers(spark, refreshed):
    high_partition_session = spark.newSession()
    high_partition_session.conf.set("spark.sql.shuffle.partitions", 160)
    Warehouse(high_partition_session, refreshed.location).gold(
        "dim_customers"
    ).compact()
    folders_before = refreshed.gold("dim_customers").manifest().folders
    stage(refreshed, ("u3", "04000", "delta", "DD", ADDRESS_CHANGE_DATE))
    dimension = customers.merge_staged_changes(refreshed)
    assert collect_rows(dimension.read().filter("is_current"), "customer_key") == [
        (3,),
        (5,),
    ]
    assert (
        len(folders_before),
        len(set(folders_before) & set(dimension.manifest().folders)),
    ) == (2, 1)


def test_sales_are_rekeyed_after_backdated_change(spark, refreshed):
    fact_table = refreshed.gold("fact_sales")
    change_date = date(2018, 4, 10)
    stage(refreshed, ("u1", "04000", "delta", "DD", change_date))
    customers.merge_staged_changes(refreshed)
    audit_df = star_integrity_audit(spark, refreshed.location)
    assert get_violation_counts(audit_df) == {"version_covers_purchase": 1}

    folders_before = set(fact_table.manifest().folders)
    assert collect_rows(rekey_sales(refreshed)) == [
        ("o4", "1", "u1", change_date, change_date, "alpha", change_date, "delta")
    ]
    assert sales(refreshed)[-1] == ("o4-1", 5, 44)
    assert len(folders_before - set(fact_table.manifest().folders)) == 1
    assert rekey_sales(refreshed).isEmpty()


def test_integrity_audit_detects_each_violation_type(refreshed):
    fact_df, customers_df, products_df = (
        refreshed.gold(name).read()
        for name in ("fact_sales", "dim_customers", "dim_products")
    )
    corrupted_df = fact_df.union(fact_df.filter("fact_id = 'o1-1'")).replace(
        "o3-1", None, "fact_id"
    )
    report_df = count_rule_violations(
        corrupted_df, customers_df.filter("customer_key <> 3"), products_df.limit(0)
    )
    assert get_violation_counts(report_df) == {
        "fact_id_present": 1,
        "fact_id_unique": 2,
        "order_totals_add_up": 4,
        "customer_key_known": 1,
        "product_listed": 7,
    }


def test_incremental_load_restates_sales_affected_by_late_rows_and_recovers_from_failure(
    refreshed,
):
    fact_table = refreshed.gold("fact_sales")
    shop = with_late_rows(refreshed)
    january_files = fact_table.read_partitions([date(2018, 1, 10)]).inputFiles()
    with stopping_at("fact_sales"):
        load_increment(refreshed, shop)
    load_increment(refreshed, shop)
    assert sales(refreshed) == [
        *((f"o1-{n}", 1, 28) for n in (1, 2, 3)),
        ("o2-1", 6, 22),
        ("o3-1", 2, None),
        ("o4-1", 3, 46),
        ("o4-2", 3, 46),
        ("o7-1", 4, 6),
    ]
    assert fact_table.read_partitions([date(2018, 1, 10)]).inputFiles() == january_files

    final_manifest = fact_table.manifest()
    load_increment(refreshed, shop)
    assert fact_table.manifest() == final_manifest


def test_incremental_load_preserves_merged_versions_and_their_sales(spark, refreshed):
    dimension = refreshed.gold("dim_customers")
    change_date = date(2018, 4, 10)
    stage(refreshed, ("u1", "04000", "delta", "DD", change_date))
    rows_before = collect_rows(customers.merge_staged_changes(refreshed).read())
    rekey_sales(refreshed)
    later_order = (
        "o9",
        "c5",
        "delivered",
        "2019-01-01 09:00:00",
        "2019-01-05 09:00:00",
        None,
    )
    load_increment(refreshed, with_late_rows(refreshed, {ORDERS: [later_order]}))
    assert collect_rows(dimension.read()) == [
        *rows_before[:4],
        (5, "u1", "04000", "delta", "DD", change_date, date(2019, 1, 1), False),
        (6, "u1", "03000", "gamma", "CC", date(2019, 1, 1), None, True),
    ]
    event_versions_df = dimension.read().filter(
        customers.is_from_change_event(dimension)
    )
    assert collect_rows(event_versions_df, "customer_key") == [(5,)]
    assert get_violation_counts(star_integrity_audit(spark, refreshed.location)) == {}


def test_lookup_pushes_key_filter_down_to_parquet(spark, refreshed, capsys):
    history_df = get_purchase_history(
        refreshed, create_df(spark, [("u3",)], "customer_unique_id string")
    )
    history_df.explain("formatted")
    assert "LessThanOrEqual(customer_key,4)" in capsys.readouterr().out


def test_publishes_latest_rows_and_quarantines_null_keys_for_every_source(
    spark, warehouse
):
    def read_raw(source):
        def make_row(key, value):
            return [key if name in source.key else value for name in source.columns]

        return make_late_df(
            spark, source, [make_row("1", "1"), make_row("1", "2"), make_row(None, "3")]
        )

    for source in SOURCES:
        non_key_column = source.columns[len(source.key)]
        latest_table = publish_latest_rows(warehouse, read_raw, source)
        assert collect_rows(latest_table.read(), non_key_column, "copies") == [("2", 2)]
        assert collect_rows(
            warehouse.quarantine(f"keyless_{source.name}").read(), non_key_column
        ) == [("3",)]


def test_sample_is_written_to_separate_target_with_only_sold_products(
    spark, refreshed, tmp_path
):
    refreshed.bronze("raw_products").append(
        make_late_df(spark, PRODUCTS, [("unsold", *"11111")])
    )
    customer_consistent_sample(spark, refreshed.location, 1, str(tmp_path / "sample"))
    sampled_products_df = (
        Warehouse(spark.newSession(), str(tmp_path / "sample"))
        .bronze("raw_products")
        .read()
    )
    assert collect_rows(sampled_products_df, "product_id") == [
        ("p1",),
        ("p2",),
        ("p3",),
        ("p4",),
    ]
    with pytest.raises(ValueError, match="would replace"):
        customer_consistent_sample(spark, refreshed.location, target=refreshed.location)


def test_silver_adds_new_rows_and_earlier_payments_of_newly_delivered_orders(refreshed):
    newly_delivered_order = ("o5", "c5", "delivered", None, "2018-06-01 09:00:00", None)
    resent_order = ("o1", "c1", "delivered", None, "2018-06-01 09:00:00", None)
    read_raw = with_late_rows(
        refreshed, LATE_ROWS | {ORDERS: [newly_delivered_order, resent_order]}
    ).raw
    with stopping_at("clean_order_payments"):
        extend_silver(refreshed, read_raw)
    extend_silver(refreshed, read_raw)
    tables = [refreshed.silver(source.clean_table) for source in LATE_ROWS]
    incremental_results = [collect_rows(table.read()) for table in tables]
    assert list(map(len, incremental_results)) == [7, 8, 10, 7]
    publish_silver(refreshed, read_raw)
    assert incremental_results == [collect_rows(table.read()) for table in tables]


def test_backfill_is_idempotent_and_leaves_other_dates_unchanged(refreshed):
    rows_before = sales(refreshed)
    for _ in range(2):
        backfill_sales(
            refreshed, with_late_rows(refreshed), date(2018, 7, 1), date(2018, 7, 10)
        )
        assert sales(refreshed) == [*rows_before, ("o7-1", 4, 6)]


def test_surrogate_key_of_deleted_version_is_not_reused(refreshed):
    shop = PublishedShop(refreshed)
    for purchases_df in (
        shop.restricted(F.col("order_id") != "o7", ORDERS).purchases,
        shop.purchases,
    ):
        dimension = customers.rebuild_customers_keeping_keys(refreshed, purchases_df)
    assert collect_rows(dimension.read(), "customer_key") == [(1,), (2,), (3,), (5,)]


def test_placeholders_are_added_once_and_only_placeholders_are_overwritten(
    spark, refreshed
):
    existing_products = collect_rows(refreshed.gold("dim_products").read())
    for _ in range(2):
        table = products.add_placeholders(
            refreshed, PublishedShop(refreshed).clean_items
        )
    assert collect_rows(table.read(), *PRODUCTS.columns) == [
        *existing_products,
        ("p9", "unknown", *[None] * 4),
    ]
    late_products = [
        (product_id, "garden", "1", "x", "3", "4") for product_id in ("p1", "p8", "p9")
    ]
    products.resolve_placeholders(
        refreshed, make_late_df(spark, PRODUCTS, late_products)
    )
    assert collect_rows(table.read(), *PRODUCTS.columns) == [
        *existing_products,
        ("p9", "garden", 1, None, 3, 4),
    ]


@pytest.mark.parametrize("period", ["month", "year"])
def test_upsert_resumes_from_last_applied_load(spark, warehouse, period):
    def make_row(order_id, customer_id, status, month):
        timestamps = None, "2020-01-01 09:00:00", None
        return (
            order_id,
            customer_id,
            status,
            *timestamps,
            datetime(2020, month, 1),
            "orders.csv",
        )

    initial_rows = [
        make_row(order_id, "first", "delivered", 1)
        for order_id in ("kept", "updated", "deleted", None)
    ]
    changed_rows = [
        make_row("updated", "second", "delivered", 2),
        make_row("deleted", "first", "canceled", 3),
    ]
    upsert_orders(warehouse, create_df(spark, initial_rows, ORDERS.raw_schema), period)
    all_orders_df = create_df(spark, initial_rows + changed_rows, ORDERS.raw_schema)
    with stopping_at("current_orders"):
        upsert_orders(warehouse, all_orders_df, period)
    table = upsert_orders(warehouse, all_orders_df, period)
    current_rows = collect_rows(table.read(), "order_id", "customer_id")
    assert current_rows == [("kept", "first"), ("updated", "second")]
    final_manifest = table.manifest()
    assert upsert_orders(warehouse, all_orders_df, period).manifest() == final_manifest
