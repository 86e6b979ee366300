"""Tests that sketches and samples stay within their documented error bounds."""

from collections import Counter, defaultdict
from math import ceil, sqrt

import pytest

from tests.brute_force import group_by_key
from tests.support import assert_same_rows, runs, run_sql, fetch_sql_rows


def get_non_null_values(folder, table, column):
    sql = f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
    return run_sql(folder, sql).column(column)


@runs("approx_column_profile", "medium", "odd")
def test_profile_is_exact_except_for_distinct_counts(result, folder):
    assert len(set(result.select("table_name", "column_name"))) == 28
    for (
        table,
        column,
        row_count,
        null_count,
        min_length,
        max_length,
        distinct_count,
    ) in result.rows:
        values = get_non_null_values(folder, table, column)
        assert [(row_count,)] == fetch_sql_rows(folder, f"SELECT count(*) FROM {table}")
        assert null_count == row_count - len(values)
        assert (min_length, max_length) == (
            min(map(len, values)),
            max(map(len, values)),
        )
        assert distinct_count == pytest.approx(len(set(values)), rel=0.05, abs=2)


@runs("approx_active_customers", "medium", "odd")
def test_sketches_estimate_distinct_customers_at_every_grouping_level(result, folder):
    customers_by_group = defaultdict(set)
    purchases = run_sql(folder, "FROM purchases")
    for customer, day, state in purchases.select(
        "customer_unique_id", "order_purchase_date", "customer_state"
    ):
        if None not in (customer, day):
            customers_by_group["month_state", day.replace(day=1), state].add(customer)
            customers_by_group["month", day.replace(day=1), None].add(customer)
            customers_by_group["state", None, state].add(customer)
            customers_by_group["all", None, None].add(customer)
    exact_counts = {
        group: len(customers) for group, customers in customers_by_group.items()
    }
    assert len(result.rows) == len(exact_counts)
    assert {row[:3]: row[3] for row in result.rows} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


@runs("approx_best_sellers", "medium", "odd")
def test_best_sellers_include_frequent_and_exclude_rare_products(result, folder):
    units = Counter(get_non_null_values(folder, "raw_order_items", "product_id"))
    total = units.total()
    assert {p for p in units if units[p] >= 0.005 * total} <= set(
        result.column("product_id")
    )
    for product, estimate, reported_total in result.rows:
        assert units[product] >= 0.004 * total
        assert abs(estimate - units[product]) <= ceil(total / 1000)
        assert reported_total == total


@runs("customer_consistent_sample", "medium", "odd")
def test_samples_ten_percent_of_customers_with_all_related_rows(result, folder):
    customer_ids = group_by_key(
        fetch_sql_rows(
            folder, "SELECT customer_unique_id, customer_id FROM raw_customers"
        )
    )
    orders = group_by_key(
        fetch_sql_rows(folder, "SELECT customer_id, order_id FROM raw_orders")
    )
    item_counts = Counter(get_non_null_values(folder, "raw_order_items", "order_id"))
    payment_counts = Counter(
        get_non_null_values(folder, "raw_order_payments", "order_id")
    )

    def count_related_rows(unique_id):
        order_ids = [
            order
            for customer_id in set(customer_ids[unique_id]) - {None}
            for order in orders[customer_id]
        ]
        child_counts = (
            sum(counts[order] for order in set(order_ids))
            for counts in (item_counts, payment_counts)
        )
        return unique_id, len(customer_ids[unique_id]), len(order_ids), *child_counts

    customer_count = len(customer_ids.keys() - {None})
    assert result.rows
    assert abs(len(result.rows) - customer_count / 10) <= 1.5 * sqrt(customer_count)
    assert_same_rows(
        result.rows, map(count_related_rows, set(result.column("customer_unique_id")))
    )
