"""Tests that payment matching keeps state only for rows that can still match."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from starloom.schemas import ORDERS, PAYMENTS, SOURCE_FILE
from starloom.sources.tables import Table
from starloom.streaming.payments import start_payment_matching
from starloom.streaming.replay import Replay
from tests.support import create_df, collect_rows


def test_evicts_expired_state_and_emits_each_payment_once(spark, warehouse):
    def build_ingest_metadata(day):
        return datetime(2020, 1, 1) + timedelta(day), str(int(day > 100))

    paid_on = {
        "old": 0,
        "lost": 1,
        "matched": 75,
        "early": 99,
        "never": 100,
        "last": 300,
    }
    ordered_on = {"old": 0, "matched": 50, "unpaid": 100, "early": 110, "last": 300}
    payments = [
        (order_id, "1", "card", "1", "5", *build_ingest_metadata(day))
        for order_id, day in paid_on.items()
    ]
    orders = [
        (order_id, *[None] * 5, *build_ingest_metadata(day))
        for order_id, day in ordered_on.items()
    ]
    replays = [
        Replay(
            create_df(spark, rows, source.raw_schema), F.col(SOURCE_FILE).cast("int")
        )
        for rows, source in ((payments, PAYMENTS), (orders, ORDERS))
    ]
    state_table = Table(
        spark, "waiting", f"{warehouse.location}/_streams/payment_matches_waiting"
    )
    for batch_id, expected_ids in enumerate(
        [["early", "matched", "never", "unpaid"], ["last", "last"]]
    ):
        for replay in replays:
            replay.deliver(batch_id)
        start_payment_matching(
            warehouse, *(r.stream for r in replays)
        ).awaitTermination()
        assert collect_rows(state_table.read(), "order_id") == list(zip(expected_ids))
    matches = collect_rows(
        warehouse.silver("payment_matches").read(), "order_id", "is_matched"
    )
    assert matches == sorted((order_id, order_id in ordered_on) for order_id in paid_on)
