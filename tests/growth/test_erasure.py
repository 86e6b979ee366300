"""Tests that erasure shuffles only IDs, not the retained rows."""

import pytest
from pyspark.sql import functions as F

from starloom.jobs.erasure import erase_people
from starloom.operators import bitmaps
from starloom.schemas import PERSON
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse
from tests.growth.watching import SHUFFLE_EXCHANGE, capture_query_plans
from tests.support import create_df, collect_rows


@pytest.mark.parametrize("most_blocks", [0, 1000])
def test_key_set_is_exact_and_prefilter_has_few_false_positives(
    as_if_large, monkeypatch, most_blocks
):
    monkeypatch.setattr(bitmaps, "_MOST_BROADCAST_BLOCKS", most_blocks)
    df = as_if_large.range(50_000).selectExpr("nullif(id, 0) AS key")
    keys = bitmaps.KeySet(df.filter("key % 10 = 0 OR key IS NULL"), "key")
    assert collect_rows(keys.rows_in(df)) == [(n,) for n in range(10, 50_000, 10)]
    assert keys.rows_in(df, nulls_match=True).count() == 5_000
    assert 5_000 < keys.sift(df)[0].count() < 9_000


def test_retained_rows_are_not_shuffled(as_if_large, tmp_path, monkeypatch):
    warehouse = Warehouse(as_if_large, str(tmp_path))
    ids = as_if_large.range(10_000, numPartitions=2).select(F.col("id").cast("string"))
    customers = warehouse.bronze("raw_customers")
    orders = warehouse.bronze("raw_orders")
    customers.replace(
        ids.selectExpr("id AS customer_id", f"nullif(right(id, 1), '0') {PERSON}")
    )
    orders.replace(ids.selectExpr("id AS order_id", "id AS customer_id"))
    write_plans = capture_query_plans(monkeypatch, Table, "_stage")

    erasure = erase_people(
        warehouse, create_df(as_if_large, [("7",), (None,)], f"{PERSON} string")
    )
    assert list(erasure.erased_rows.values()) == [1_000, 1_000]
    expected = sorted((str(n),) for n in range(10_000) if n % 10 != 7)
    assert collect_rows(orders.read(), "order_id") == expected
    assert [SHUFFLE_EXCHANGE in plan for plan in write_plans] == [False, False]
