"""Tests for atomic table writes and for creating and cleaning up shared scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.session import run_concurrently
from starloom.sources.layout import PartitionLayout
from starloom.sources.scratch import create_scratch_folder, scratch_scope
from starloom.sources.tables import RowCountMismatchError, Table
from tests.support import create_df, collect_rows

DAYS = [date(2020, 1, n) for n in (1, 2, 3)]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, "numbers", str(tmp_path))
    table.replace(spark.range(3), {"batch": 1})
    return table


@pytest.fixture
def daily(spark, tmp_path):
    return Table(
        spark, "daily", str(tmp_path), PartitionLayout("day", cluster_by=("id",))
    )


def test_row_count_mismatch_reports_both_counts_and_rolls_back(spark, table):
    with pytest.raises(
        RowCountMismatchError, match="numbers: expected 5 rows but staged 4"
    ):
        table.replace(spark.range(4), {"batch": 2}, expected_rows=5)
    assert (table.read().count(), table.mark("batch"), table.superseded_paths()) == (
        3,
        1,
        [],
    )


def test_failed_write_preserves_existing_rows(spark, table):
    failing_df = spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "broken row").isNull()
    )
    with pytest.raises(Exception, match="broken row"):
        table.replace(failing_df)
    assert table.read().count() == 3


def test_overwriting_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 1"))
    assert (collect_rows(table.read()), table.mark("batch")) == ([(2,)], None)
    assert snapshot_df.count() == table.read(version=1).count() == 3
    assert len(table.superseded_paths()) == 1


def test_compaction_preserves_rows_and_commit_metadata(spark, table):
    table.append(spark.range(2), {"stream": 7})
    table.compact()
    assert (table.read().count(), table.manifest().marks) == (
        5,
        {"batch": 1, "stream": 7},
    )
    assert len(table.manifest().folders) == 1


def test_append_matches_columns_by_name_and_ensure_never_truncates(spark, tmp_path):
    table = Table(spark, "pairs", str(tmp_path))
    first_df = create_df(spark, [(1, "x")], "a int, b string")
    for df in (first_df, create_df(spark, [("y", 2)], "b string, a int")):
        table.ensure(first_df.schema)
        table.append(df)
    with pytest.raises(TypeError):
        table.append(create_df(spark, [("3", "z")], "a string, b string"))
    table.append(create_df(spark, [(3, True)], "a int, c boolean"), add_columns=True)
    assert collect_rows(table.read()) == [
        (1, "x", None),
        (2, "y", None),
        (3, None, True),
    ]


def test_replace_partitions_preserves_files_in_other_partitions(spark, daily):
    daily.replace(create_df(spark, [(day, 0) for day in DAYS], "day date, id int"))
    untouched_files = daily.read_partitions(DAYS[:1]).inputFiles()
    replacement_df = create_df(spark, [(DAYS[1], 1)], "day date, id int")
    with pytest.raises(ValueError, match="outside the partitions"):
        daily.replace_partitions(replacement_df, DAYS[2:])
    daily.replace_partitions(replacement_df, DAYS[1:])
    assert collect_rows(daily.read()) == [(DAYS[0], 0), (DAYS[1], 1)]
    assert daily.read_partitions(DAYS[:1]).inputFiles() == untouched_files


def test_exchange_rows_rewrites_only_affected_files(spark, warehouse):
    def make_sales_df(start, end):
        date_col = F.lit(DAYS[0]).alias("order_purchase_date")
        return spark.range(start, end).select(
            date_col, F.col("id").alias("customer_key"), product_col
        )

    table = warehouse.gold("fact_sales")
    product_col = F.lit("p").alias("product_id")
    warehouse.register_in_catalog()
    table.replace(make_sales_df(0, 5000))
    for key in (0, 4999):
        files = set(table.read().inputFiles())
        table.exchange_rows(
            "customer_key", make_sales_df(key, key + 1), make_sales_df(-1, 0), DAYS
        )
        assert (
            len(files) > len(files - set(table.read_partitions(DAYS).inputFiles())) == 1
        )
    for df in (table.read(), spark.table(table.name)):
        assert collect_rows(df, "customer_key") == list(zip([-1, -1, *range(1, 4999)]))


def test_large_partition_is_split_into_files_with_disjoint_key_ranges(spark, daily):
    shuffled_ids = (F.col("id") * 7919 % 5000).alias("id")
    daily.replace(spark.range(5000).select(F.lit(DAYS[0]).alias("day"), shuffled_ids))
    paths = [urlparse(file).path for file in daily.read().inputFiles()]
    ids_per_file = sorted(
        pq.ParquetFile(path).read()["id"].to_pylist() for path in paths
    )
    assert len(ids_per_file) > 1
    assert [n for ids in ids_per_file for n in ids] == list(range(5000))


def test_identical_rows_are_distributed_across_write_tasks(spark, daily):
    constant_columns = {"day": F.lit(DAYS[0]), "id": F.lit(0)}
    daily.replace(spark.range(0, 1000, numPartitions=4).withColumns(constant_columns))
    assert len(daily.read().inputFiles()) > 1
    assert daily.read().count() == 1000


def test_bucket_lookup_uses_stored_bucket_count(spark, tmp_path):
    Table(spark, "hashed", str(tmp_path), PartitionLayout("id", buckets=5)).replace(
        spark.range(100)
    )
    table = Table(spark, "hashed", str(tmp_path), PartitionLayout("id", buckets=7))
    affected_buckets = table.partitions_of(spark.range(1))
    table.replace_partitions(
        table.read_partitions(affected_buckets).filter("id > 0"), affected_buckets
    )
    assert collect_rows(table.read()) == [(n,) for n in range(1, 100)]
    assert len(set(table.manifest(1).folders) & set(table.manifest(2).folders)) == 4


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    unscoped_path = Path(create_scratch_folder(spark, "kept"))
    with scratch_scope():
        scoped_paths = run_concurrently(
            spark, lambda label: Path(create_scratch_folder(spark, label)), "ab"
        )
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert unscoped_path.exists()
    assert unscoped_path.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
