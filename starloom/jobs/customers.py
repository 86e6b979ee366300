"""Build and maintain `dim_customers`. Each job commits once, so partial results are never visible."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.change_log import apply_change_log
from starloom.operators.keys import max_key
from starloom.operators.merge import MergeResult, change_feed, merge_batch
from starloom.plans.addresses import standardize_addresses
from starloom.plans.customers import (
    Purchases,
    build_dimension_with_changes,
    assign_stable_surrogate_keys,
)
from starloom.plans.shop import RawExportShop
from starloom.schemas import (
    CUSTOMER_CHANGES_SCHEMA,
    CUSTOMER_DIMENSION,
    CUSTOMERS,
    ORDERS,
)
from starloom.sources.csv_files import (
    has_extra_fields,
    select_columns,
    scan_csv,
    parse_fields,
)
from starloom.sources.landing import Files
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.tables import Watermarks, AppendableTable, Table
from starloom.sources.warehouse import Warehouse

# Metadata key for the highest surrogate key assigned before the dimension's latest write.
MAX_SURROGATE_KEY = "highest_key"
# Metadata key for the surrogate keys after which the origin switched between orders and change events.
_ORIGIN_BOUNDARIES = "origin_turns"


class MergeFailed(RuntimeError):
    """Raised when a merge fails before committing, leaving the dimension unchanged."""


def highest_key(dimension: Table) -> int:
    """Return the highest customer key ever assigned, including the keys of deleted versions."""
    recorded_max_key = dimension.mark(MAX_SURROGATE_KEY, 0)
    # The filter enables data skipping: file statistics prune everything but the latest write.
    new_versions_df = dimension.read().filter(F.col("customer_key") > recorded_max_key)
    return max(recorded_max_key, max_key(new_versions_df, "customer_key"))


def build_key_metadata(dimension: Table, *, for_reported_changes: bool) -> Watermarks:
    """Build the metadata for a write whose new surrogate keys start at `MAX_SURROGATE_KEY` + 1."""
    max_assigned_key = highest_key(dimension)
    boundaries = dimension.mark(_ORIGIN_BOUNDARIES, [])
    origin_changed = for_reported_changes != (len(boundaries) % 2 == 1)
    return {
        MAX_SURROGATE_KEY: max_assigned_key,
        _ORIGIN_BOUNDARIES: (
            [*boundaries, max_assigned_key] if origin_changed else boundaries
        ),
    }


def is_from_change_event(dimension: Table) -> Column:
    """Check whether a stored version came from a merged or streamed change rather than an order."""
    boundaries = F.lit(dimension.mark(_ORIGIN_BOUNDARIES, [])).cast("array<bigint>")
    return (
        F.size(F.filter(boundaries, lambda boundary: boundary < F.col("customer_key")))
        % 2
        == 1
    )


def replace_versions(
    dimension: Table,
    existing_df: DataFrame,
    updated_df: DataFrame,
    buckets: list[int],
    marks: Watermarks,
) -> None:
    """Replace the versions in `existing_df` with `updated_df`, rewriting only files that differ."""
    updated_df = materialize(updated_df.select(*existing_df.columns))
    deletes_df = existing_df.subtract(updated_df)
    inserts_df = updated_df.subtract(existing_df)
    dimension.exchange_rows("customer_key", deletes_df, inserts_df, buckets, marks)


@scratch_scope()
def rebuild_customers(
    warehouse: Warehouse, purchases: Purchases, marks: Watermarks | None = None
) -> Table:
    """Rebuild the dimension from order history, reassigning surrogate keys from 1.

    This discards merged changes and may change keys, so the fact table must be rebuilt afterwards.
    """
    table = warehouse.gold("dim_customers")
    table.replace(purchases.dimension(), marks)
    return table


@scratch_scope()
def rebuild_customers_keeping_keys(warehouse: Warehouse, purchases: Purchases) -> Table:
    """Rebuild the dimension from order history, preserving existing surrogate keys."""
    table = warehouse.gold("dim_customers")
    max_assigned_key = highest_key(table)
    rebuilt_df = assign_stable_surrogate_keys(
        table.read(), purchases.history(), max_assigned_key, purchases.hot_people
    )
    table.replace(rebuilt_df, {MAX_SURROGATE_KEY: max_assigned_key})
    return table


def staging_table(warehouse: Warehouse) -> AppendableTable:
    """Get or create the staging table for address changes. It accepts a SQL `INSERT` by name."""
    table = warehouse.gold("stg_customer_changes")
    table.ensure(CUSTOMER_CHANGES_SCHEMA)
    return table


def stage_changes(warehouse: Warehouse, changes_df: DataFrame) -> Table:
    """Append address changes to the staging table without validation, creating it if needed."""
    table = staging_table(warehouse)
    table.insert(changes_df)
    return table


@scratch_scope()
def stage_csv_changes(warehouse: Warehouse, files: Files) -> Table:
    """Stage changes from CSV files, matching columns by header name.

    Values stay as written, and only an unquoted empty field is null. A date not in year-month-day
    format becomes null, so the merge rejects it. If any record has extra fields, nothing is staged.
    """
    records_df = scan_csv(warehouse.spark, files).records
    if malformed := records_df.filter(has_extra_fields()).first():
        raise ValueError(
            f"{malformed.file_name}: more fields than the header: {malformed.text}"
        )
    column_mapping = {name: name for name in CUSTOMER_CHANGES_SCHEMA.names}
    raw_df = select_columns(
        records_df.withColumn("fields", parse_fields()), column_mapping, null_tokens=()
    )
    change_date = F.when(
        F.col("change_date").like("%-%-%"), F.col("change_date").try_cast("date")
    )
    return stage_changes(
        warehouse, raw_df.withColumn("change_date", change_date).select(*column_mapping)
    )


@scratch_scope()
def merge_staged_changes(
    warehouse: Warehouse, *, keep_intermediate: bool = False
) -> Table:
    """Merge the staging table into the dimension and quarantine rejected changes.

    Only each customer's latest change is applied, unless `keep_intermediate` is set, which creates a
    version for every intermediate address. Raises `MergeFailed` with the cause on any error.
    """
    table = warehouse.gold("dim_customers")
    merge_fn = apply_change_log if keep_intermediate else merge_batch
    try:
        changes_df = staging_table(warehouse).read()
        affected_partitions = table.partitions_of(changes_df)
        result: MergeResult = merge_fn(
            table.read_partitions(affected_partitions), changes_df, CUSTOMER_DIMENSION
        )
        warehouse.quarantine("refused_changes").replace(result.refused)
        marks = build_key_metadata(table, for_reported_changes=True)
        table.replace_partitions(
            result.keyed(after=marks[MAX_SURROGATE_KEY]), affected_partitions, marks
        )
    except Exception as cause:
        raise MergeFailed(
            f"{table.name} is unchanged, as the merge failed: {cause}"
        ) from cause
    return table


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish each customer's address history from their orders."""
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    return rebuild_customers(warehouse, shop.purchases).read()


def dim_customers_conformed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension on standardized addresses, so a respelled or missing city adds no version."""
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    purchases = Purchases(
        shop.clean_orders, standardize_addresses(shop.clean_customers)
    )
    return rebuild_customers(warehouse, purchases).read()


def dim_customers_stable_keys(
    spark: SparkSession, folder: str, first_build_before: date = date(2023, 7, 1)
) -> DataFrame:
    """Build the dimension from the early loads, rebuild it from all loads, and flag preserved keys."""
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    initial_shop = shop.loaded_before(first_build_before, ORDERS, CUSTOMERS)
    rebuild_customers(warehouse, initial_shop.purchases)
    table = rebuild_customers_keeping_keys(warehouse, shop.purchases)
    is_key_preserved = F.col("customer_key") <= table.mark(MAX_SURROGATE_KEY)
    return table.read().withColumns(
        {
            "key_kept": is_key_preserved,
            "previous_key": F.when(is_key_preserved, F.col("customer_key")),
        }
    )


def stage_customer_changes(
    spark: SparkSession, folder: str, second_batch_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Stage the address changes in two batches, with older and undated changes first."""
    warehouse = Warehouse.temporary(spark)
    changes_df = RawExportShop(spark, folder).customer_changes
    is_recent = F.coalesce(F.col("change_date") >= second_batch_from, F.lit(False))
    stage_changes(warehouse, changes_df.filter(~is_recent))
    return stage_changes(warehouse, changes_df.filter(is_recent)).read()


def _prepare_merge_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    rebuild_customers(warehouse, shop.purchases)
    stage_changes(warehouse, shop.customer_changes)
    return warehouse


def scd2_merge_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored dimension after merging each customer's latest staged change."""
    return merge_staged_changes(_prepare_merge_warehouse(spark, folder)).read()


def customer_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versions closed and opened by merging the staged changes, for syncing replicas."""
    table = merge_staged_changes(_prepare_merge_warehouse(spark, folder))
    previous_df = table.read(table.manifest().version - 1)
    return change_feed(previous_df, table.read(), CUSTOMER_DIMENSION)


def scd2_apply_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored dimension after applying every staged change in date order."""
    return merge_staged_changes(
        _prepare_merge_warehouse(spark, folder), keep_intermediate=True
    ).read()


def scd2_rebuild_with_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the dimension from both orders and changes, so backdated changes apply in date order."""
    table = Warehouse.temporary(spark).gold("dim_customers")
    shop = RawExportShop(spark, folder)
    table.replace(
        build_dimension_with_changes(
            shop.clean_orders, shop.clean_customers, shop.customer_changes
        )
    )
    return table.read()
