"""Tests that compare the CSV ingestion jobs with Python's CSV reader."""

from datetime import datetime
from math import ceil

from starloom.schemas import CUSTOMERS, ITEMS, SOURCES
from tests.brute_force import build_bronze_table, read_landed_files, get_source_name
from tests.support import assert_same_rows, runs, fetch_sql_rows, write_exports

EXPECTED_COLUMNS = {source.name: set(source.columns) for source in SOURCES}


def get_header_names(files, source):
    return {
        name
        for file, rows in files.items()
        if get_source_name(file) == source
        for name in rows[0]
    }


@runs("bronze_load", "small", "odd")
def test_every_header_column_is_stored(result, folder):
    files, expected = read_landed_files(folder), []
    for source in EXPECTED_COLUMNS:
        rows = build_bronze_table(files, source)
        for name in get_header_names(files, source):
            values = [row[name] for row in rows if name in row]
            counts = (
                len(rows),
                len(rows) - len(values),
                len(set(values)),
                sum(map(len, values)),
            )
            expected.append((source, name, *counts))
    assert_same_rows(result.rows, expected)


@runs(["csv_raw_scan", "stream_bronze_files"], "medium", "odd")
def test_records_load_unchanged_with_one_ingestion_timestamp_per_file(
    result, query, folder
):
    source = CUSTOMERS if query == "csv_raw_scan" else ITEMS
    columns = [*source.columns, "_source_file"]
    rows = build_bronze_table(read_landed_files(folder), source.name)
    assert_same_rows(
        result.select(*columns), (tuple(map(row.get, columns)) for row in rows)
    )
    file_timestamps = set(result.select("_source_file", "_ingested_at"))
    assert len(file_timestamps) == len(dict(file_timestamps))
    assert None not in dict(file_timestamps).values()


@runs("csv_file_audit", "medium", "odd")
def test_audit_counts_malformed_records_and_header_drift(result, folder):
    expected = []
    for name, (header, *records) in read_landed_files(folder).items():
        expected_columns = EXPECTED_COLUMNS.get(get_source_name(name))
        actual_columns = set(header)
        short_count = sum(len(record) < len(header) for record in records)
        long_count = sum(len(record) > len(header) for record in records)
        missing = expected_columns and ",".join(
            sorted(expected_columns - actual_columns)
        )
        extra = expected_columns and ",".join(sorted(actual_columns - expected_columns))
        expected.append(
            (
                name,
                bool(expected_columns),
                len(records),
                short_count,
                long_count,
                missing,
                extra,
            )
        )
    assert_same_rows(result.rows, expected)


@runs("bronze_file_reconciliation", "odd")
def test_every_record_is_stored_or_quarantined(result, folder):
    expected = []
    for name, (header, *records) in read_landed_files(folder).items():
        quarantined_count = sum(len(record) > len(header) for record in records)
        if get_source_name(name) in EXPECTED_COLUMNS:
            expected.append(
                (
                    name,
                    len(records),
                    len(records) - quarantined_count,
                    quarantined_count,
                    True,
                )
            )
    assert_same_rows(result.rows, expected)


def build_table_inventory(files, tmp_path):
    """Return the expected name, layer, row count, null count and control total for each table."""
    expected, raw_tables = [], {}
    for source in SOURCES:
        rows = build_bronze_table(files, source.name)
        columns = get_header_names(files, source.name) | set(source.columns)
        null_count = sum(len(columns - row.keys()) for row in rows)
        expected.append((source.raw_table, "bronze", len(rows), null_count, None))
        lineage = datetime(2024, 1, 1), "any.csv"
        raw_tables[source.raw_table] = [
            (*map(row.get, source.columns), *lineage) for row in rows
        ]

    export_dir = write_exports(tmp_path, raw_tables)
    layers = {source.clean_table: "silver" for source in SOURCES}
    layers |= dict.fromkeys(["dim_customers", "dim_products", "fact_sales"], "gold")
    total_exprs = {
        "clean_order_payments": "sum(payment_value)",
        "clean_order_items": "sum(price)",
        "fact_sales": "sum(product_unit_price)",
    }
    for table, layer in layers.items():
        rows = fetch_sql_rows(export_dir, f"SELECT * FROM {table}")
        (control_total,) = fetch_sql_rows(
            export_dir, f"SELECT {total_exprs.get(table, 'NULL')} FROM {table}"
        )[0]
        expected.append(
            (
                table,
                layer,
                len(rows),
                sum(row.count(None) for row in rows),
                control_total,
            )
        )
    return expected


@runs("bronze_manifest_load", "small", "odd")
def test_creates_one_table_per_file_with_all_required_columns(result, folder):
    expected = []
    for name, (header, *records) in read_landed_files(folder).items():
        rows = build_bronze_table({name: [header, *records]}, get_source_name(name))
        if EXPECTED_COLUMNS.get(get_source_name(name), set()) <= set(header):
            for position, column in enumerate(header, 1):
                values = [row[column] for row in rows if column in row]
                counts = len(rows), len(rows) - len(values), sum(map(len, values))
                expected.append(
                    (f"bronze_listed.{name[:-4]}", position, column, *counts)
                )
    assert_same_rows(result.rows, expected)
