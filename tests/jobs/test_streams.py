"""Tests that a stream restarted after failing between table writes loses and duplicates no rows."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import functions as F

from starloom.audits.integrity import star_integrity_audit
from starloom.jobs.bronze import load_bronze
from starloom.jobs.customers import merge_staged_changes, stage_changes
from starloom.jobs.refresh import refresh_from_bronze
from starloom.plans.shop import PublishedShop
from starloom.schemas import CUSTOMER_CHANGES_SCHEMA, ITEMS, ORDERS, PAYMENTS
from starloom.streaming.bronze import start_bronze_stream
from starloom.streaming.orders import start_order_cleaning, start_order_volume
from starloom.streaming.payments import (
    start_payment_matching,
    stream_order_payment_match,
)
from starloom.streaming.replay import Replay
from starloom.streaming.star import start_customer_history, start_sales_stream
from tests.jobs import example_shop
from tests.jobs.faults import stopping_at
from tests.support import create_df, collect_rows, write_exports, write_files


def crash_and_restart(table_name, start_query):
    """Fail a micro-batch just before it publishes, then just after, then let the stream finish."""
    with stopping_at(table_name):
        start_query().awaitTermination()
    with stopping_at(table_name, published=True):
        start_query().awaitTermination()
    start_query().awaitTermination()


def make_lineage(day):
    return datetime(2020, 1, 1) + timedelta(days=day), "load.csv"


def order(order_id, status="delivered", day=0):
    return order_id, "c1", status, None, "2020-01-01 09:00:00", None, *make_lineage(day)


def test_file_rows_are_loaded_or_quarantined_exactly_once(warehouse, csv_folder):
    def start_query():
        return start_bronze_stream(
            warehouse, csv_folder, ITEMS, example_shop.FILE_PREFIX
        )

    crash_and_restart("raw_order_items", start_query)
    start_query().awaitTermination()
    assert warehouse.bronze("raw_order_items").read().count() == 9
    assert warehouse.quarantine("surplus_order_items").read().count() == 1


def test_order_is_accepted_or_rejected_exactly_once(spark, warehouse):
    orders_df = create_df(
        spark,
        [order("a"), order("a", day=9), order("b", "canceled")],
        ORDERS.raw_schema,
    )
    orders = Replay(orders_df, F.lit(0))
    orders.deliver(0)
    crash_and_restart(
        "distinct_orders", lambda: start_order_cleaning(warehouse, orders.stream)
    )
    assert collect_rows(warehouse.silver("distinct_orders").read(), "order_id") == [
        ("a",)
    ]
    assert collect_rows(warehouse.quarantine("rejected_orders").read(), "order_id") == [
        ("b",)
    ]


def test_out_of_order_change_is_inserted_into_history_by_date(spark, refreshed):
    august = date(2018, 8, 1)
    october = date(2018, 10, 1)
    rows = [("u3", "1", "later", "AA", october), ("u3", "1", "sooner", "AA", august)]
    batch_id_col = (F.col("change_date") == august).cast("int")
    changes = Replay(create_df(spark, rows, CUSTOMER_CHANGES_SCHEMA), batch_id_col)
    changes.deliver(0)
    start_customer_history(refreshed, changes.stream).awaitTermination()
    changes.deliver(1)
    crash_and_restart(
        "dim_customers", lambda: start_customer_history(refreshed, changes.stream)
    )
    versions_df = refreshed.gold("dim_customers").read().filter("customer_key > 3")
    assert collect_rows(versions_df, "customer_key", "customer_city", "valid_to") == [
        (4, "beta", august),
        (5, "later", None),
        (6, "sooner", october),
    ]


def test_payments_match_within_thirty_days_inclusive_or_expire_unmatched(
    spark, warehouse
):
    payment_days = {
        "early": 0,
        "too early": -1,
        "late": 60,
        "too late": 61,
        "waiting": 200,
    }
    payments = [
        (order_id, "1", "card", "1", "5", *make_lineage(day))
        for order_id, day in payment_days.items()
    ]
    orders = [
        *(order(order_id, day=30) for order_id in payment_days),
        order("newest", day=200),
    ]
    replays = [
        Replay(create_df(spark, rows, source.raw_schema), F.lit(0))
        for rows, source in ((payments, PAYMENTS), (orders, ORDERS))
    ]
    for replay in replays:
        replay.deliver(0)
    start_payment_matching(
        warehouse, *(replay.stream for replay in replays)
    ).awaitTermination()
    matches = collect_rows(
        warehouse.silver("payment_matches").read(), "order_id", "is_matched"
    )
    assert matches == [
        ("early", True),
        ("late", True),
        ("too early", False),
        ("too late", False),
    ]


def test_payment_with_skewed_order_key_is_unmatched_only_if_no_row_matches(
    either_plan, tmp_path
):
    orders = [*[order("hot", day=0)] * 30, order("hot", "canceled", day=100)]
    payments = [
        ("hot", str(day), "card", "1", "5", *make_lineage(day))
        for day in (0, 100, 200, 200)
    ]
    folder = write_exports(
        tmp_path, {"raw_orders": orders, "raw_order_payments": payments}
    )
    matches_df = stream_order_payment_match(either_plan, folder)
    assert collect_rows(
        matches_df.groupBy("payment_sequential", "order_status").count()
    ) == [
        (0, "delivered", 30),
        (100, "canceled", 1),
        (200, None, 2),
    ]


def make_replay(spark, schema, *batches):
    """Build a replay that delivers each list of rows as a separate batch."""
    numbered_rows = [
        (*row, batch_id) for batch_id, rows in enumerate(batches) for row in rows
    ]
    df = create_df(spark, numbered_rows, f"{schema.toDDL()}, delivery int")
    replay = Replay(df, F.col("delivery"))
    replay.stream = replay.stream.drop("delivery")
    return replay


def run_batch(start_query, batch_id, *replays):
    for replay in replays:
        replay.deliver(batch_id)
    start_query(*(replay.stream for replay in replays)).awaitTermination()


def test_streaming_and_batch_loads_do_not_duplicate_files(
    warehouse, csv_folder, tmp_path
):
    late_files = example_shop.files({"order_items": "o7,2,p1,,1,1"}, "late")
    landing_folder = write_files(tmp_path / "in box", example_shop.files() | late_files)
    for _ in range(2):
        load_bronze(warehouse, csv_folder, [ITEMS], example_shop.FILE_PREFIX)
        start_bronze_stream(
            warehouse, landing_folder, ITEMS, example_shop.FILE_PREFIX
        ).awaitTermination()
        assert warehouse.bronze("raw_order_items").read().count() == 10
        assert warehouse.quarantine("surplus_order_items").read().count() == 1


def test_customer_stream_picks_up_dimension_updates_from_other_jobs(spark, refreshed):
    def make_address_change(city, month, customer_unique_id="u3"):
        return customer_unique_id, "1", city, "AA", date(2019, month, 1)

    def collect_history():
        return collect_rows(
            dimension.read().filter("customer_key > 3"), *dimension.read().columns[::3]
        )

    dimension = refreshed.gold("dim_customers")
    start_query = partial(start_customer_history, refreshed)
    batches = (
        [make_address_change("a", 1), make_address_change("x", 1, None)],
        [make_address_change("c", 4), make_address_change("y", 2)],
        [make_address_change("d", 5)],
    )
    changes = make_replay(spark, CUSTOMER_CHANGES_SCHEMA, *batches)
    run_batch(start_query, 0, changes)
    initial_log_folders = refreshed.silver("customer_change_log").manifest().folders
    stage_changes(
        refreshed,
        create_df(spark, [make_address_change("b", 3)], CUSTOMER_CHANGES_SCHEMA),
    )
    merge_staged_changes(refreshed)
    run_batch(start_query, 1, changes)
    valid_to_dates = [*(date(2019, month, 1) for month in (1, 3, 4)), None]
    assert collect_history() == list(
        zip([4, 5, 6, 7], ["beta", "a", "b", "c"], valid_to_dates)
    )
    for table_name, city in (("incomplete_changes", "x"), ("back_dated_changes", "y")):
        assert collect_rows(
            refreshed.quarantine(table_name).read(), "customer_city"
        ) == [(city,)]

    refresh_from_bronze(refreshed, PublishedShop(refreshed).raw)
    run_batch(start_query, 2, changes)
    assert collect_history() == [(4, "beta", date(2019, 5, 1)), (5, "d", None)]
    assert set(initial_log_folders) < set(
        refreshed.silver("customer_change_log").manifest().folders
    )
    assert (
        star_integrity_audit(spark, refreshed.location)
        .filter("violating_rows > 0")
        .isEmpty()
    )


def test_new_item_restates_its_order_once_without_rewriting_other_files(
    spark, refreshed
):
    fact_table = refreshed.gold("fact_sales")
    shop = PublishedShop(refreshed)
    files_before = set(fact_table.read().inputFiles())
    items = make_replay(
        spark, ITEMS.raw_schema, [("o4", "2", "p4", None, "1", "1", *make_lineage(0))]
    )
    items.deliver(0)
    crash_and_restart(
        "fact_sales", lambda: start_sales_stream(refreshed, items.stream, shop)
    )
    restated_rows = collect_rows(
        fact_table.read().filter("order_id = 'o4'"), "fact_id", "order_total_sale"
    )
    assert restated_rows == [("o4-1", 46), ("o4-2", 46)]
    assert len(files_before - set(fact_table.read().inputFiles())) == 1


def test_order_row_is_counted_once_per_sliding_window(spark, warehouse):
    order_row = ("a", "c1", "delivered", *["2020-01-01 09:00:00"] * 3, *make_lineage(1))
    orders = make_replay(spark, ORDERS.raw_schema, [order_row], [order_row])
    run_batch(partial(start_order_volume, warehouse), 0, orders)
    orders.deliver(1)
    crash_and_restart(
        "order_volume", lambda: start_order_volume(warehouse, orders.stream)
    )
    assert (
        collect_rows(warehouse.gold("order_volume").read(), "order_rows") == [(2,)] * 7
    )


def test_payment_is_matched_once_or_quarantined_as_late(spark, warehouse):
    def make_payment(day):
        return "a", str(day), "card", "1", "5", *make_lineage(day)

    payments = make_replay(
        spark,
        PAYMENTS.raw_schema,
        [make_payment(20)],
        [make_payment(day) for day in (1, 17, 18)],
    )
    orders = make_replay(
        spark, ORDERS.raw_schema, [order("a", day=21)], [order("b", day=2)]
    )
    start_query = partial(start_payment_matching, warehouse, disorder_days=3)
    run_batch(start_query, 0, payments, orders)
    for replay in (payments, orders):
        replay.deliver(1)
    crash_and_restart(
        "payment_matches", lambda: start_query(payments.stream, orders.stream)
    )
    matches = warehouse.silver("payment_matches")
    late_payments = warehouse.quarantine("late_order_payments")
    assert collect_rows(matches.read(), "payment_sequential") == [(18,), (20,)]
    assert collect_rows(late_payments.read(), "payment_sequential") == [("1",), ("17",)]
    assert collect_rows(warehouse.quarantine("late_orders").read(), "order_id") == [
        ("b",)
    ]
