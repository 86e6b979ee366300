"""Tests for erasing a customer's data from a persisted warehouse."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from starloom.cli import main
from starloom.jobs.customers import highest_key, merge_staged_changes, stage_changes
from starloom.jobs.erasure import erase_people
from starloom.jobs.refresh import refresh_from_files
from starloom.schemas import CUSTOMER_CHANGES_SCHEMA
from tests.jobs import example_shop
from tests.jobs.faults import stopping_at
from tests.support import create_df, collect_rows


def read_warehouse_as_text(warehouse) -> str:
    files = Path(urlparse(warehouse.location).path).rglob("part-*.parquet")
    return "".join(str(pq.ParquetFile(file).read().to_pylist()) for file in files)


def test_retry_after_failure_erases_rows_from_all_files(spark, warehouse, csv_folder):
    refresh_from_files(warehouse, csv_folder, file_prefix=example_shop.FILE_PREFIX)
    changes = create_df(
        spark, [("u1", "1", "delta", "D", date(2001, 1, 1))], CUSTOMER_CHANGES_SCHEMA
    )
    stage_changes(warehouse, changes)
    merge_staged_changes(warehouse)
    with stopping_at("raw_orders"):
        erase_people(warehouse, changes)
    assert erase_people(warehouse, changes).copies_left == []

    remaining_data = read_warehouse_as_text(warehouse)
    assert [
        key
        for key in ("u1", "c1", "o1", "o4", "o5", "o7")
        if f"'{key}'" in remaining_data
    ] == ["o7"]
    assert collect_rows(warehouse.gold("dim_customers").read(), "customer_key") == [
        (4,)
    ]
    manifests = [table.manifest() for table in warehouse.tables()]
    assert not any(erase_people(warehouse, changes).erased_rows.values())
    assert [table.manifest() for table in warehouse.tables()] == manifests


def test_reports_superseded_paths_and_preserves_max_surrogate_key(
    refreshed, tmp_path, capsys
):
    (tmp_path / "people.txt").write_text("u3\n")
    main(["erase", refreshed.location, f"{tmp_path}/people.txt"])
    dimension = refreshed.gold("dim_customers")
    output = capsys.readouterr().out
    (superseded_path,) = dimension.superseded_paths()
    assert "gold_dw.dim_customers: 1 rows erased" in output
    assert f"still to delete: {superseded_path}" in output
    assert highest_key(dimension) == 4
