"""Tests that models score every row, including dirty data, and are accurate on held-out data."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import group_by_key
from tests.support import assert_same_rows, runs, fetch_sql_rows

DELIVERED_ORDERS_SQL = "FROM fact_orders WHERE order_status = 'delivered'"
LATEST_PRODUCTS_SQL = """
    FROM typed_products
    WHERE product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id
        ORDER BY raw._ingested_at DESC, raw.product_category_name DESC, raw.product_weight_g DESC,
                 raw.product_length_cm DESC, raw.product_height_cm DESC, raw.product_width_cm DESC
    )
"""


def area_under_roc(labels_and_scores):
    scores = group_by_key(labels_and_scores)
    margins = np.subtract.outer(scores[True], scores[False])
    return np.mean(margins > 0) + np.mean(margins == 0) / 2


@runs("late_delivery_risk", "medium", "odd")
def test_late_delivery_risk_scores_every_held_out_order(result, folder):
    expected_sql = f"""
        SELECT order_id, delivered_date > estimated_date AS is_late
        {DELIVERED_ORDERS_SQL} AND purchase_date >= '2023-07-01' AND is_late IS NOT NULL
    """
    assert_same_rows(
        result.select("order_id", "is_late"), fetch_sql_rows(folder, expected_sql)
    )
    assert all(
        0 <= probability <= 1 for probability in result.column("late_probability")
    )


@runs("late_delivery_risk", "medium")
def test_late_delivery_risk_meets_auc_threshold(result):
    assert area_under_roc(result.select("is_late", "late_probability")) >= 0.72


@runs("repeat_purchase_propensity", "medium", "odd")
def test_repeat_purchase_propensity_scores_every_prior_customer(result, folder):
    expected_sql = f"""
        SELECT customer_unique_id, count(*) FILTER (purchase_date < '2023-10-01') AS prior,
               bool_or(purchase_date BETWEEN '2023-10-01' AND '2023-12-31')
        {DELIVERED_ORDERS_SQL} AND customer_unique_id IS NOT NULL
        GROUP BY ALL HAVING prior > 0
    """
    assert_same_rows(
        (row[:3] for row in result.rows), fetch_sql_rows(folder, expected_sql)
    )
    assert all(
        0 <= probability <= 1 for probability in result.column("repeat_probability")
    )


@runs("repeat_purchase_propensity", "medium")
def test_repeat_purchase_propensity_meets_auc_threshold(result):
    assert area_under_roc(result.select("bought_again", "repeat_probability")) >= 0.75


@runs("missing_category_prediction", "medium")
def test_category_prediction_meets_held_out_accuracy_threshold(result):
    assert (
        np.mean([label == predicted for _, label, predicted in result.rows if label])
        >= 0.4
    )


@runs("customer_segments", "medium", "odd")
def test_every_customer_is_assigned_a_segment(result, folder):
    customers = fetch_sql_rows(folder, "FROM customer_rfm_scores")
    assert_same_rows((row[:4] for row in result.rows), (row[:4] for row in customers))
    assert set(result.column("segment")) == set(range(5))


@runs("customer_segments", "small", "medium")
def test_segments_are_compact(result):
    recency, orders, spend, segment = np.array(
        [row[1:] for row in result.rows], dtype=float
    ).T
    points = np.column_stack(
        [recency, np.log1p(orders), np.log1p(np.maximum(spend, 0))]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[segment == n].mean(axis=0) for n in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(points)), segment.astype(int)].sum()
        <= 0.36 * points.size
    )
    assert np.mean(distances.argmin(axis=1) == segment) >= 0.95


def get_purchases_by_period(folder):
    select_clause = "SELECT DISTINCT order_purchase_date < '2023-07-01', customer_unique_id, product_id"
    periods = group_by_key(
        (row[0], row[1:])
        for row in fetch_sql_rows(folder, f"{select_clause} FROM fact_sales")
    )
    return set(periods[True]), set(periods[False])


def count_daily_units(folder):
    return Counter(
        fetch_sql_rows(folder, "SELECT category, order_purchase_date FROM sales")
    )


@runs("product_copurchase_rank", "medium", "odd")
def test_centrality_matches_brute_force_page_rank(result, folder):
    basket_items = fetch_sql_rows(folder, "FROM delivered_baskets")
    degrees = Counter(a for a, _ in brute_force.count_cooccurrences(basket_items))
    scores = brute_force.page_rank(basket_items, iterations=10)
    assert_same_rows(
        result.rows, ((p, degrees[p], score) for p, score in scores.items())
    )
