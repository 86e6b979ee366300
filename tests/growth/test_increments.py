"""Tests that replacing a few rows does not join the unchanged rows."""

from starloom.sources.layout import PartitionLayout
from starloom.sources.tables import Table
from tests.growth.watching import SHUFFLE_EXCHANGE, capture_query_plans
from tests.support import collect_rows


def test_unchanged_rows_in_rewritten_files_are_not_shuffled(
    as_if_large, tmp_path, monkeypatch
):
    table = Table(
        as_if_large, "numbers", str(tmp_path), PartitionLayout("id", buckets=2)
    )
    table.replace(as_if_large.range(10_000))
    write_plans = capture_query_plans(monkeypatch, Table, "_stage")

    table.exchange_rows(
        "id", as_if_large.range(0, 10_000, 7), as_if_large.range(-3, 0), [0, 1]
    )
    assert collect_rows(table.read()) == [(n,) for n in range(-3, 10_000) if n % 7]
    assert [SHUFFLE_EXCHANGE in plan for plan in write_plans] == [False]
