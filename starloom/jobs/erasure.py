"""Erase people, their customer records and their orders from every table of a warehouse."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.customers import MAX_SURROGATE_KEY, highest_key, stage_changes
from starloom.jobs.refresh import summarize_tables, refresh_from_bronze
from starloom.operators.bitmaps import KeySet
from starloom.operators.frames import union_all
from starloom.plans.shop import RawExportShop, PublishedShop
from starloom.schemas import CUSTOMERS, ORDERS, PERSON, SOURCES
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.tables import (
    PLACE,
    Table,
    with_row_positions,
    exclude_row_positions,
)
from starloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ErasureResult:
    """Deleted row counts per table, and the paths that need manual cleanup."""

    erased_rows: Mapping[str, int]
    copies_left: list[str]
    """Superseded writes from earlier runs. They may contain erased rows until they are deleted."""


@scratch_scope()
def erase_people(warehouse: Warehouse, people: DataFrame) -> ErasureResult:
    """Delete every row that references one of `people`, their customer records or their orders.

    Nothing is rebuilt, so all other rows keep their keys, and erased keys are never reused. A table
    is published only if its deleted and remaining row counts reconcile. The two tables that link
    people to orders are processed last, so an interrupted run can be safely retried.

    Superseded copies written by this run are deleted, and those from earlier runs are returned.
    Landed files and stream checkpoints are not modified: a refresh from the same files reloads the
    erased rows.
    """
    customers, orders = (
        warehouse.bronze(source.raw_table) for source in (CUSTOMERS, ORDERS)
    )
    person_ids = KeySet(people, PERSON)
    customer_ids = KeySet(person_ids.rows_in(customers.read()), "customer_id")
    key_sets = (
        person_ids,
        customer_ids,
        KeySet(customer_ids.rows_in(orders.read()), "order_id"),
    )

    tables, deleted_counts = warehouse.tables(), {}
    other_tables = [
        table for table in tables if table.name not in (orders.name, customers.name)
    ]
    for table_group in (other_tables, [orders], [customers]):
        counts = run_concurrently(
            warehouse.spark,
            lambda table: _delete_rows_by_id(table, key_sets),
            table_group,
        )
        deleted_counts.update(zip((table.name for table in table_group), counts))
    return ErasureResult(
        deleted_counts, [path for table in tables for path in table.purge()]
    )


def _delete_rows_by_id(table: Table, key_sets: Sequence[KeySet]) -> int:
    """Rewrite a table without the rows that match any of `key_sets`, and return the number deleted.

    Matches are found from the ID columns alone, so the retained rows never go through a join.
    """
    if not table.manifest().folders:
        return 0
    df = table.read()
    indexed_df = with_row_positions(df)
    matched_dfs = [
        key_set.rows_in(indexed_df) for key_set in key_sets if key_set.key in df.columns
    ]
    if ("fields", "array<string>") in df.dtypes:
        # A quarantined record's fields are not mapped to columns, so any of them may be an ID.
        exploded_df = indexed_df.select(*PLACE, F.explode("fields"))
        matched_dfs += [
            key_set.rows_in(exploded_df.toDF(*PLACE, key_set.key))
            for key_set in key_sets
        ]
    if not matched_dfs:
        return 0

    positions_df = union_all(matched_df.select(*PLACE) for matched_df in matched_dfs)
    positions_df = materialize(
        positions_df.distinct() if len(matched_dfs) > 1 else positions_df
    )
    if deleted_count := positions_df.count():
        marks = table.manifest().marks
        if table.name.endswith(".dim_customers"):
            marks[MAX_SURROGATE_KEY] = highest_key(table)
        table.replace(
            exclude_row_positions(df, positions_df),
            marks,
            expected_rows=df.count() - deleted_count,
        )
    return deleted_count


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse, erase everyone with a staged change, and count deleted and remaining rows."""
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    run_concurrently(
        spark, lambda s: warehouse.bronze(s.raw_table).replace(shop.raw(s)), SOURCES
    )
    changes_table = stage_changes(warehouse, shop.customer_changes)
    refresh_from_bronze(warehouse, PublishedShop(warehouse).raw)
    count_exprs = (
        F.when(F.col("table_name") == table_name.partition(".")[2], deleted_count)
        for table_name, deleted_count in erase_people(
            warehouse, changes_table.read()
        ).erased_rows.items()
    )
    erased_rows = F.coalesce(*count_exprs).cast("bigint").alias("erased_rows")
    return summarize_tables(warehouse).select(
        "table_name", erased_rows, "row_count", "null_cells"
    )
