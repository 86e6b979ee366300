"""End-to-end tests of the full refresh, from CSV files to the star schema."""

from datetime import date

import pytest

from starloom.audits.files import audit_csv_folder, reconcile_files
from starloom.audits.star import grain_audit, multi_city_customers
from starloom.jobs import bronze
from starloom.jobs.refresh import (
    summarize_tables,
    refresh_from_bronze,
    refresh_from_files,
)
from starloom.plans import silver
from starloom.plans.shop import PublishedShop, Shop
from starloom.schemas import CITY, FACT_SALES_SCHEMA, ORDERS, PERSON, Source
from starloom.sources.tables import RowCountMismatchError
from tests.jobs import example_shop
from tests.jobs.faults import stopping_at
from tests.support import collect_rows, write_files


def test_silver_drops_undelivered_orders_and_imputes_product_nulls(refreshed):
    summary_df = summarize_tables(refreshed).filter("layer = 'silver'")
    assert dict(collect_rows(summary_df, "table_name", "row_count")) == {
        "clean_orders": 5,
        "clean_order_payments": 5,
        "clean_products": 4,
        "clean_order_items": 9,
        "clean_customers": 7,
    }
    assert collect_rows(refreshed.gold("dim_products").read())[1:3] == [
        ("p2", "unknown", 300, 20, 20, 20),
        ("p3", "books", 300, 20, 30, 30),
    ]


def test_customer_history_starts_at_first_order_and_tracks_address_changes(refreshed):
    assert collect_rows(refreshed.gold("dim_customers").read()) == [
        (1, "u1", "01000", "alpha", "AA", date(2018, 1, 10), date(2018, 3, 10), False),
        (2, "u1", "02000", "beta", "BB", date(2018, 3, 10), date(2018, 4, 10), False),
        (3, "u1", "01000", "alpha", "AA", date(2018, 4, 10), None, True),
        (4, "u3", "02000", "beta", "BB", date(2018, 7, 10), None, True),
    ]


def test_fact_has_one_row_per_item_with_point_in_time_customer_key(refreshed):
    fact_df = refreshed.gold("fact_sales").read()
    assert fact_df.schema == FACT_SALES_SCHEMA
    measures = "total_payment_installments", *fact_df.columns[-5:]
    assert collect_rows(fact_df, "fact_id", "customer_key", *measures) == [
        ("o1-1", 1, 4, 2, 20, 25.5, 2.5, 28),
        ("o1-2", 1, 4, 2, 20, 25.5, 2.5, 28),
        ("o1-3", 1, 4, 1, 5.5, 25.5, 2.5, 28),
        ("o2-1", 1, 2, 1, 20, 20, 2, 22),
        ("o3-1", 2, None, 1, None, None, 1, None),
        ("o4-1", 3, 1, 1, 40, 40, 4, 44),
    ]


def test_audits_read_published_tables(spark, refreshed):
    expected_lost = [("o2", 2, 1, "lost"), ("o5", 1, 0, "lost"), ("o7", 1, 0, "lost")]
    assert collect_rows(grain_audit(spark, refreshed.location)) == expected_lost
    assert collect_rows(multi_city_customers(spark, refreshed.location)) == [
        ("u1", 3, 5)
    ]


@pytest.mark.parametrize("buyer", [[], [PERSON], [PERSON, CITY]])
def test_derived_sales_match_published_sales(refreshed, buyer):
    published_shop = PublishedShop(refreshed)
    derived_rows = collect_rows(Shop(published_shop.raw).sales(*buyer))
    assert len(derived_rows) == 6
    assert derived_rows == collect_rows(published_shop.sales(*buyer))


def test_interrupted_refresh_resumes_and_matches_first_run(refreshed, csv_folder):
    first_summary = collect_rows(summarize_tables(refreshed).drop("built_by_run"))
    with stopping_at("dim_products"):
        refresh_from_files(refreshed, csv_folder, "second", example_shop.FILE_PREFIX)
    assert refreshed.gold("fact_sales").mark("refresh") == "first"

    refresh_from_files(refreshed, csv_folder, "second", example_shop.FILE_PREFIX)
    assert (
        collect_rows(summarize_tables(refreshed).drop("built_by_run")) == first_summary
    )
    resumed_tables = [
        table.name for table in refreshed.tables() if table.mark("run") == 2
    ]
    assert resumed_tables == ["gold_dw.dim_products", "gold_dw.fact_sales"]


def test_failed_row_count_check_keeps_old_table_and_stops_before_gold(
    refreshed, monkeypatch
):
    original = silver.payments_of
    monkeypatch.setattr(silver, "payments_of", lambda *dfs: original(*dfs).limit(4))
    with pytest.raises(
        RowCountMismatchError, match="payments: expected 5 rows but staged 4"
    ):
        refresh_from_bronze(refreshed, PublishedShop(refreshed).raw)
    assert refreshed.silver("clean_order_payments").read().count() == 5
    assert refreshed.gold("dim_customers").mark("refresh") == "first"


def test_bronze_load_that_loses_rows_is_rejected(refreshed, csv_folder, monkeypatch):
    original = bronze.bronze_rows
    monkeypatch.setattr(bronze, "bronze_rows", lambda *args: original(*args).limit(6))
    with pytest.raises(
        RowCountMismatchError, match="raw_orders: expected 7 rows but staged 6"
    ):
        bronze.load_bronze(refreshed, csv_folder, [ORDERS], example_shop.FILE_PREFIX)
    assert refreshed.bronze("raw_orders").read().count() == 7
    assert refreshed.quarantine("surplus_orders").manifest().version == 1


def test_failed_orders_publish_leaves_silver_unchanged(refreshed):
    with stopping_at("clean_orders"):
        refresh_from_bronze(refreshed, PublishedShop(refreshed).raw)
    assert {table.manifest().version for table in refreshed.tables()} == {1}


def test_files_are_selected_by_source_name_only_and_all_are_audited(
    spark, warehouse, tmp_path
):
    names = ["_orders_4.csv", "orders_1.csv", "orders_2.CSV", "orders_3.txt"]
    folder = write_files(tmp_path / "landing", dict.fromkeys(names, "order_id\no1\n"))
    bronze.load_bronze(warehouse, folder, [ORDERS])
    assert collect_rows(warehouse.bronze("raw_orders").read(), "_source_file") == list(
        zip(names[1:])
    )
    audit_rows = collect_rows(
        audit_csv_folder(spark, folder), "file_name", "listed", "record_count"
    )
    assert audit_rows == [
        (names[0], False, None),
        *((name, True, 1) for name in names[1:]),
    ]


def test_wrong_file_prefix_does_not_truncate_tables(refreshed, csv_folder):
    with pytest.raises(FileNotFoundError, match="no files for orders, order_items"):
        refresh_from_files(refreshed, csv_folder, file_prefix="mistyped_")
    assert {table.manifest().version for table in refreshed.tables()} == {1}


def test_custom_source_takes_column_names_from_csv_header(warehouse, tmp_path):
    folder = write_files(
        tmp_path / "landing", {"ratings_1.csv": "id,ID,a.b c,\n1,2,3,4\n"}
    )
    bronze.load_bronze(warehouse, folder, [Source("ratings", key=(), fields={})])
    ratings_df = (
        warehouse.bronze("raw_ratings").read().drop("_ingested_at", "_source_file")
    )
    assert ratings_df.first().asDict() == {
        "id_": "1",
        "ID": "2",
        "a.b c": "3",
        "_": "4",
    }


def test_reconciliation_detects_file_that_was_never_loaded(refreshed, tmp_path):
    files = example_shop.files() | example_shop.files({"products": "p5,toys"}, "late")
    report_df = reconcile_files(
        refreshed, write_files(tmp_path / "all", files), example_shop.FILE_PREFIX
    )
    assert collect_rows(report_df.filter("NOT balanced OR quarantined_rows > 0")) == [
        ("shop_order_items_all.csv", 10, 9, 1, True),
        ("shop_products_late.csv", 1, 0, 0, False),
    ]
