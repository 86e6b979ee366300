"""Incrementally load newly landed files into Bronze, Silver and the star schema.

Each table stores its own ingestion watermark, so a run interrupted between two tables resumes with
the remaining ones. Bronze must be append-only and must not change during a run.
"""

from collections import ChainMap, Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.bronze import LOADED_FILES, append_new_files, source_name
from starloom.jobs.customers import (
    MAX_SURROGATE_KEY,
    is_from_change_event,
    build_key_metadata,
    replace_versions,
)
from starloom.jobs.products import rebuild_products
from starloom.jobs.refresh import (
    summarize_tables,
    is_refresh_current,
    refresh_from_bronze,
    refresh_from_files,
)
from starloom.jobs.sales import (
    rebuild_star,
    build_sales_for_orders,
    read_published_sales,
)
from starloom.jobs.silver import publish_products
from starloom.operators.bitmaps import KeySet
from starloom.operators.frames import union_all
from starloom.operators.skew import semi_join
from starloom.plans import silver
from starloom.plans.customers import (
    Purchases,
    assign_stable_surrogate_keys,
    join_orders_to_customers,
    restore_reported_versions,
)
from starloom.plans.shop import (
    RawExportShop,
    PublishedShop,
    RawTableReader,
    Shop,
    get_load_watermarks,
)
from starloom.schemas import (
    CATALOGUE_THROUGH,
    INGESTED_AT,
    LOADED_THROUGH,
    NIGHTLY_SOURCES,
    ORDERS,
    PAYMENTS,
    PERSON,
    PRODUCTS,
    SALE_DATE,
    SOURCES,
    Source,
)
from starloom.session import run_concurrently
from starloom.sources.landing import list_landed_files, unpack_files
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.tables import Watermarks, Table
from starloom.sources.warehouse import Warehouse


def _loaded_after(watermark: str | None) -> Column:
    return F.col(INGESTED_AT) > watermark if watermark else F.lit(True)


def load_incremental_files(
    warehouse: Warehouse, csv_folders: Sequence[str], file_prefix: str = ""
) -> None:
    """Load new files from `csv_folders` into Bronze, and bring Silver and Gold up to date.

    Files are identified by name, so they may move between folders. With no new files, nothing
    changes. If no refresh has completed on the current Bronze tables, the downstream layers are
    fully rebuilt.
    """
    landed_files = ChainMap(
        *(list_landed_files(warehouse.spark, folder) for folder in csv_folders)
    )
    append_new_files(warehouse, landed_files, SOURCES, file_prefix)
    shop = PublishedShop(warehouse)
    if is_refresh_current(warehouse):
        load_increment(warehouse, shop)
        return
    for source in SOURCES:
        warehouse.bronze(source.raw_table).ensure(source.raw_schema)
    refresh_from_bronze(warehouse, shop.raw)


@scratch_scope()
def extend_silver(warehouse: Warehouse, raw: RawTableReader) -> None:
    """Append new rows from the nightly sources to the Silver tables built by a previous refresh.

    New products change the medians used for imputation, so both product tables are then rebuilt.
    """
    source_watermarks = get_load_watermarks(raw)

    def get_new_rows(source: Source, is_new: Column) -> DataFrame:
        if source is ORDERS:
            return raw(ORDERS).filter(is_new & silver.is_delivered())
        if source is not PAYMENTS:
            return raw(source).filter(is_new)
        raw_dfs = [raw(ORDERS), raw(PAYMENTS)]
        order_ids_df = materialize(
            union_all(df.filter(is_new).select("order_id") for df in raw_dfs)
        )
        affected_dfs = (semi_join(df, order_ids_df, "order_id") for df in raw_dfs)
        return silver.get_delivered_order_payments(*affected_dfs).filter(is_new)

    def append_new_rows(source: Source) -> None:
        table = warehouse.silver(source.clean_table)
        marks = table.manifest().marks
        if LOADED_THROUGH not in marks:
            raise ValueError(
                f"{table.name} can only be extended after a refresh has built it"
            )
        if marks[LOADED_THROUGH] != source_watermarks[LOADED_THROUGH]:
            new_df = get_new_rows(source, _loaded_after(marks[LOADED_THROUGH]))
            table.append(silver.parse_columns(new_df, source), source_watermarks)

    run_concurrently(warehouse.spark, append_new_rows, NIGHTLY_SOURCES)
    if (
        warehouse.gold("dim_products").mark(CATALOGUE_THROUGH)
        != source_watermarks[CATALOGUE_THROUGH]
    ):
        publish_products(warehouse, raw, source_watermarks)
        rebuild_products(warehouse, source_watermarks)


@scratch_scope()
def load_increment(warehouse: Warehouse, shop: Shop) -> None:
    """Update the star schema with the rows ingested from all five sources since its last build.

    Customers with new orders get the same history as in a full rebuild, plus any versions created by
    merges. Retained versions keep their surrogate keys. A star schema with no watermark is fully
    rebuilt. A `PublishedShop` reads from the Silver tables, so those are updated first.
    """
    if isinstance(shop, PublishedShop):
        extend_silver(warehouse, shop.raw)
    fact = warehouse.gold("fact_sales")
    dimension = warehouse.gold("dim_customers")
    fact_watermarks = fact.manifest().marks
    source_watermarks = get_load_watermarks(shop.raw)
    if LOADED_THROUGH not in fact_watermarks:
        rebuild_star(warehouse, shop, source_watermarks)
        return
    if all(
        (source_watermarks[key] or "") <= (fact_watermarks.get(key) or "")
        for key in source_watermarks
    ):
        return

    increment = shop.restricted(
        _loaded_after(fact_watermarks[LOADED_THROUGH]), *NIGHTLY_SOURCES
    )
    affected_customers_df = _find_affected_customers(shop, increment)
    person_ids = KeySet(affected_customers_df, PERSON)
    customer_records_df = materialize(
        person_ids.rows_in(shop.clean_customers, nulls_match=True)
    )
    purchases = Purchases(
        KeySet(customer_records_df, "customer_id").sift(shop.clean_orders)[0],
        customer_records_df,
    )
    if dimension.mark(LOADED_THROUGH) != source_watermarks[LOADED_THROUGH]:
        _rebuild_customer_history(dimension, person_ids, purchases, source_watermarks)

    rekey_candidates_df = purchases.rows.join(affected_customers_df, PERSON).filter(
        F.col(SALE_DATE) >= F.col("since")
    )
    affected_dfs = [rekey_candidates_df, increment.clean_items, increment.payments]
    if fact_watermarks.get(CATALOGUE_THROUGH) != source_watermarks[CATALOGUE_THROUGH]:
        new_products_df = shop.raw(PRODUCTS).filter(
            _loaded_after(fact_watermarks.get(CATALOGUE_THROUGH))
        )
        affected_dfs.append(semi_join(shop.clean_items, new_products_df, "product_id"))
    order_ids_df = union_all(df.select("order_id") for df in affected_dfs)
    restated_df = materialize(build_sales_for_orders(warehouse, shop, order_ids_df))
    # Orders only gain rows, so the restated rows' date partitions also cover their existing rows.
    fact.exchange_rows(
        "order_id",
        restated_df,
        restated_df,
        fact.partitions_of(restated_df),
        source_watermarks,
    )


def _find_affected_customers(shop: Shop, increment: Shop) -> DataFrame:
    """Return customers with a new order or customer row, with `since` as the earliest affected date.

    An undated purchase sorts before all others, so it can affect the customer's entire history.
    """
    new_dfs = increment.clean_orders, increment.clean_customers
    customer_ids = KeySet(
        union_all(df.select("customer_id") for df in new_dfs), "customer_id"
    )
    orders_df, _ = customer_ids.sift(shop.clean_orders)
    purchases_df = join_orders_to_customers(
        orders_df, customer_ids.rows_in(shop.clean_customers)
    )
    sale_date = F.coalesce(SALE_DATE, F.lit("0001-01-01").cast("date"))
    return materialize(
        purchases_df.groupBy(PERSON).agg(F.min(sale_date).alias("since"))
    )


def _rebuild_customer_history(
    dimension: Table, person_ids: KeySet, purchases: Purchases, marks: Watermarks
) -> None:
    affected_partitions = dimension.partitions_of(person_ids.values)
    hot_keys = purchases.hot_people
    marks = {**marks, **build_key_metadata(dimension, for_reported_changes=False)}
    partitions_df = dimension.read_partitions(affected_partitions)
    existing_df = materialize(person_ids.rows_in(partitions_df, nulls_match=True))
    history_df = restore_reported_versions(
        purchases.history(),
        existing_df.filter(is_from_change_event(dimension)),
        hot_keys,
    )
    rebuilt_df = assign_stable_surrogate_keys(
        existing_df, history_df, marks[MAX_SURROGATE_KEY], hot_keys
    )
    replace_versions(dimension, existing_df, rebuilt_df, affected_partitions, marks)


def fact_incremental_load(
    spark: SparkSession, folder: str, first_build_before: date = date(2023, 12, 1)
) -> DataFrame:
    """Return the fact table after an initial load of early data and an incremental load of the rest."""
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    load_increment(warehouse, shop.loaded_before(first_build_before, *NIGHTLY_SOURCES))
    load_increment(warehouse, shop)
    return read_published_sales(warehouse)


def warehouse_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize tables after alternating refreshes of half the archive and incremental loads of all."""
    lines_df = RawExportShop(spark, folder).landing_lines
    location = Warehouse.temporary(spark).location
    file_names = sorted(
        row.file_name for row in lines_df.select("file_name").distinct().collect()
    )
    files_by_source = (
        [name for name in file_names if source_name(name) == s.name] for s in SOURCES
    )
    is_first_half = F.col("file_name").isin(
        [n for files in files_by_source for n in files[: (len(files) + 1) // 2]]
    )
    initial_folder = unpack_files(lines_df.filter(is_first_half))
    incremental_folder = unpack_files(lines_df.filter(~is_first_half))

    def run_load(run_no: int) -> DataFrame:
        warehouse, previous_counts = Warehouse(spark, location), Counter()
        if run_no % 2:
            refresh_from_files(warehouse, initial_folder, allow_missing=True)
        else:
            previous_counts = _count_loaded_files(warehouse)
            load_incremental_files(warehouse, [initial_folder, incremental_folder])
        count_exprs = (
            F.when(
                F.col("table_name") == table_name,
                file_count - previous_counts[table_name],
            )
            for table_name, file_count in _count_loaded_files(warehouse).items()
        )
        return summarize_tables(warehouse).select(
            F.lit(run_no).alias("run_no"),
            "table_name",
            F.coalesce(*count_exprs).cast("bigint").alias("files_loaded"),
            "row_count",
            "null_cells",
            "amount",
        )

    return union_all(materialize(run_load(run_no)) for run_no in (1, 2, 3, 4))


def _count_loaded_files(warehouse: Warehouse) -> dict[str, int]:
    table_names = (source.raw_table for source in SOURCES)
    return {
        name: len(warehouse.bronze(name).mark(LOADED_FILES, [])) for name in table_names
    }
