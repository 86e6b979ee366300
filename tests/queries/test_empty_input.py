"""Tests that every query handles empty input tables."""

from starloom.registry import named_queries
from tests.support import runs

# These queries return per-table, per-column or overall summary rows even for empty input.
FIXED_ROW_COUNTS = {
    "approx_column_profile": 28,
    "approx_measure_quantiles": 35,
    "customer_erasure": 14,
    "freight_cost_model": 1,
    "full_refresh": 13,
    "orphan_key_audit": 8,
    "published_sql_names": 24,
    "silver_refresh": 5,
    "star_integrity_audit": 6,
    "typing_loss_profile": 13,
    "warehouse_increment": 52,
}


@runs(sorted(named_queries()), "empty")
def test_query_handles_empty_input(result, query):
    assert len(result.rows) == FIXED_ROW_COUNTS.get(query, 0)
