"""Tests that the Spark job count does not grow with the number of listed files."""

from uuid import uuid4

import pytest

from starloom.jobs.bronze import IngestBatch
from starloom.jobs.listed_files import load_listed_files
from starloom.sources.tables import RowCountMismatchError
from tests.support import collect_rows, write_files


def test_files_with_same_header_share_spark_jobs(spark, warehouse, tmp_path):
    files = {f"day_{n:02}.csv": f"id,write_id\n{n},x\n" for n in range(40)}
    files["none.csv"] = "id,write_id\n"
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        tables = load_listed_files(
            warehouse, write_files(tmp_path / "in", files), files
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) < len(files)
    loaded_rows = collect_rows(tables[7].read(), "id", "write_id_", "_source_file")
    assert loaded_rows == [("7", "x", "day_07.csv")]
    assert collect_rows(tables[-1].read(), "id") == []


def test_row_count_mismatch_names_table_and_blocks_publish(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(IngestBatch, "fitting", lambda self, file: 2)
    folder = write_files(tmp_path / "in", {"short.csv": "id\n1\n"})
    with pytest.raises(RowCountMismatchError, match="listed.short"):
        load_listed_files(warehouse, folder, ["short.csv"], "listed")
    assert warehouse.tables() == []
