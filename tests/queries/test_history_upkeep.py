"""Tests for star schema variants with no SQL spec, against standard builds or brute force."""

from collections import Counter
from operator import contains

from starloom.schemas import SOURCES
from tests import brute_force
from tests.brute_force import Version
from tests.support import assert_same_rows, runs, fetch_sql_rows, write_exports

SILVER_TABLES = [source.clean_table for source in SOURCES]
GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]


def count_rows_and_nulls(rows):
    return len(rows), sum(row.count(None) for row in rows)


@runs(["scd2_apply_change_log", "stream_customer_history"], "medium", "odd")
def test_applying_change_log_matches_daily_merges(result, folder):
    existing_by_key = {
        key: Version(*row) for key, *row in fetch_sql_rows(folder, "FROM dim_customers")
    }
    changes = fetch_sql_rows(folder, "FROM stg_customer_changes")
    expected = brute_force.merged_day_by_day(list(existing_by_key.values()), changes)
    assert_same_rows((row[1:] for row in result.rows), expected)

    merged_by_key = {key: Version(*row) for key, *row in result.rows}
    assert len(merged_by_key) == len(result.rows)
    assert all(
        merged_by_key[key][:5] == version[:5]
        for key, version in existing_by_key.items()
    )
    assert min(merged_by_key.keys() - existing_by_key.keys()) > max(existing_by_key)


@runs("dim_customers_stable_keys", "medium", "odd")
def test_rebuild_preserves_surrogate_keys_of_retained_versions(
    result, folder, tmp_path
):
    initial_tables = {
        table: fetch_sql_rows(folder, f"FROM {table} WHERE _ingested_at < '2023-07-01'")
        for table in ("raw_orders", "raw_customers")
    }
    first_build = fetch_sql_rows(
        write_exports(tmp_path, initial_tables), "FROM dim_customers"
    )
    initial_versions = {row[0]: row[1:6] for row in first_build}
    rebuilt = fetch_sql_rows(
        folder, "SELECT * EXCLUDE (customer_key) FROM dim_customers"
    )
    assert_same_rows((row[1:8] for row in result.rows), rebuilt)

    retained_versions = {
        row[0]: row[1:6] for row in result.rows if row[8:] == (True, row[0])
    }
    assert retained_versions.items() <= initial_versions.items()
    assert Counter(retained_versions.values()) == Counter(
        initial_versions.values()
    ) & Counter(r[:5] for r in rebuilt)
    new_key_offsets = sorted(
        row[0] - len(first_build) for row in result.rows if row[8:] == (False, None)
    )
    assert new_key_offsets == list(range(1, len(rebuilt) - len(retained_versions) + 1))


@runs("dim_customers_conformed", "medium", "odd")
def test_conformed_history_matches_history_of_standardized_addresses(result, folder):
    canonical_cities = {
        row[:2]: row[3] for row in fetch_sql_rows(folder, "FROM city_name_conformance")
    }
    address_columns = "customer_city, customer_state, customer_zip_code_prefix"
    zip_city_counts = Counter(
        (zip_code, canonical_cities.get((state, city), city))
        for city, state, zip_code in fetch_sql_rows(
            folder, f"SELECT {address_columns} FROM clean_customers"
        )
        if None not in (city, zip_code)
    )
    top_city_by_zip = dict(
        sorted(
            zip_city_counts,
            key=lambda pair: (-zip_city_counts[pair], pair),
            reverse=True,
        )
    )

    def standardize_address(city, state, zip_code):
        city = (
            top_city_by_zip.get(zip_code)
            if city is None
            else canonical_cities.get((state, city), city)
        )
        return city, state and state.upper(), zip_code

    purchases_sql = f"SELECT customer_unique_id, order_purchase_timestamp, order_id, {address_columns} FROM purchases"
    expected = brute_force.history(
        (*r[:3], *standardize_address(*r[3:]))
        for r in fetch_sql_rows(folder, purchases_sql)
    )
    assert_same_rows((row[1:] for row in result.rows), expected)
    assert len(result.rows) < len(fetch_sql_rows(folder, "FROM dim_customers"))
