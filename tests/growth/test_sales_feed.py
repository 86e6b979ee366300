"""Tests that a micro-batch of order items does not materialize its own sale lines."""

from datetime import datetime

from starloom.streaming import star
from tests.support import collect_rows, write_exports


def test_materializes_only_existing_lines_of_updated_orders(
    spark, tmp_path, monkeypatch
):
    # Synthetic data in which one item arrives after the rest of its order.
    def build_ingest_metadata(day):
        return datetime(2020, 1, day), "file"

    timestamps = ["2020-01-01 09:00:00"] * 3
    order_items = zip("abcdea", "111112", [1, 1, 2, 2, 3, 3])
    tables = {
        "raw_orders": [
            (key, key, "delivered", *timestamps, *build_ingest_metadata(1))
            for key in "abcde"
        ],
        "raw_customers": [
            (key, key, "1", "alpha", "AA", *build_ingest_metadata(1)) for key in "abcde"
        ],
        "raw_order_payments": [
            (key, "1", "card", "1", "5", *build_ingest_metadata(1)) for key in "abcde"
        ],
        "raw_products": [("p", "toys", "1", "1", "1", "1", *build_ingest_metadata(1))],
        "raw_order_items": [
            (key, item_id, "p", None, "5", "1", *build_ingest_metadata(day))
            for key, item_id, day in order_items
        ],
    }
    materialized_ids = []
    original_materialize = star.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        materialized_ids.extend(
            collect_rows(materialized_df, "fact_id") if "fact_id" in df.columns else []
        )
        return materialized_df

    monkeypatch.setattr(star, "materialize", materialize_spy)
    fact = star.stream_fact_sales(spark, write_exports(tmp_path, tables))
    expected_totals = [("a-1", 12), ("a-2", 12), *((f"{key}-1", 6) for key in "bcde")]
    assert collect_rows(fact, "fact_id", "order_total_sale") == expected_totals
    assert materialized_ids == [("a-1",)]
