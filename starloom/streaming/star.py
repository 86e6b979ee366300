"""Streaming updates to the customer dimension and the sales fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.jobs.customers import (
    MAX_SURROGATE_KEY,
    build_key_metadata,
    rebuild_customers,
    replace_versions,
)
from starloom.jobs.sales import read_published_sales
from starloom.operators.bitmaps import KeySet
from starloom.operators.change_log import apply_change_log
from starloom.operators.frames import union_all
from starloom.operators.keys import key_range_filter
from starloom.operators.merge import incomplete_changes, invalid_change_reason
from starloom.operators.point_in_time import point_in_time_join
from starloom.operators.skew import NO_HOT_KEYS, find_hot_keys, semi_join
from starloom.plans import silver
from starloom.plans.customers import assign_stable_surrogate_keys
from starloom.plans.sales import filter_paid_orders, build_sale_lines, with_order_totals
from starloom.plans.shop import RawExportShop, Shop
from starloom.schemas import (
    ADDRESS,
    CUSTOMER_DIMENSION,
    FACT_SALES_SCHEMA,
    ITEMS,
    LOADED_THROUGH,
    PERSON,
    SALE_DATE,
    SALE_LINE_COLUMNS,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from starloom.streaming.replay import (
    Replay,
    batch_by_load_time,
    batch_arbitrarily,
    run_replays,
)
from starloom.streaming.sinks import MicroBatch, start_stream


def start_customer_history(
    warehouse: Warehouse, changes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that applies address changes, possibly out of order, to `dim_customers`.

    A late-arriving change can alter the effect of every later one, so changes are appended to a log
    and each micro-batch replays the log for its own customers only. Unchanged versions keep their
    surrogate keys, and only files containing a changed version are rewritten.

    Replays start from a base snapshot: the dimension as last published by another job. The results
    of a merge, incremental load or refresh are therefore never undone, and changes that predate
    them are quarantined.
    """
    dimension = warehouse.gold("dim_customers")

    def process_batch(batch: MicroBatch) -> None:
        rejected = incomplete_changes(batch.rows, CUSTOMER_DIMENSION)
        batch.append_to(warehouse.quarantine("incomplete_changes"), rejected)
        if batch.is_new_to(dimension):
            _replay_customer_changes(warehouse, batch)

    return start_stream(warehouse, "dim_customers", changes, process_batch, interval)


def _replay_customer_changes(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Rebuild the history of the batch's customers from the base snapshot and the change log."""
    dimension = warehouse.gold("dim_customers")
    changes = batch.rows.filter(invalid_change_reason(CUSTOMER_DIMENSION).isNull())
    metadata = build_key_metadata(dimension, for_reported_changes=True)
    base, version = dimension.mark("replay_base", {}), dimension.manifest().version
    if base.get("continued_in") != version:
        base = {"version": version, MAX_SURROGATE_KEY: metadata[MAX_SURROGATE_KEY]}

    def append_and_read_log(table_name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a log and return all entries for these customers since the base snapshot."""
        log = warehouse.silver(table_name)
        entries = df.withColumn("base", F.lit(base["version"]))
        log.ensure(entries.schema)
        prior_entries = log.read_partitions(log.partitions_of(changes))
        batch.append_to(log, entries)
        prior_entries = semi_join(
            prior_entries.filter(F.col("base") == base["version"]), changes, PERSON
        )
        return df.unionByName(prior_entries.drop("base"))

    affected_partitions = dimension.partitions_of(changes)
    existing = materialize(
        semi_join(dimension.read_partitions(affected_partitions), changes, PERSON)
    )
    is_in_base = F.col("customer_key") <= base[MAX_SURROGATE_KEY]
    still_open = existing.filter(is_in_base & F.col("is_current"))
    open_at_base = append_and_read_log(
        "versions_before_change_log", still_open
    ).distinct()
    closed_at_base = existing.filter(is_in_base).join(
        open_at_base.select("customer_key"), "customer_key", "anti"
    )
    base_versions = materialize(closed_at_base.unionByName(open_at_base))

    revision = apply_change_log(
        base_versions,
        append_and_read_log("customer_change_log", changes),
        CUSTOMER_DIMENSION,
    )
    back_dated = revision.refused.intersect(
        changes.withColumn("reason", F.lit("back_dated"))
    )
    batch.append_to(warehouse.quarantine("back_dated_changes"), back_dated)
    streamed_versions = existing.filter(~is_in_base)
    new_versions = assign_stable_surrogate_keys(
        streamed_versions, revision.opened, metadata[MAX_SURROGATE_KEY], NO_HOT_KEYS
    )
    metadata = {
        **metadata,
        **batch.marks,
        "replay_base": base | {"continued_in": version + 1},
    }
    replace_versions(
        dimension,
        existing,
        revision.existing.unionByName(new_versions),
        affected_partitions,
        metadata,
    )


def start_sales_stream(
    warehouse: Warehouse, raw_items: DataFrame, shop: Shop, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that adds order items to `fact_sales` and recomputes affected order totals.

    The paid purchases of `shop` are persisted by order on the first start, and again on the first
    start after a refresh or incremental load. Each micro-batch looks up customer keys in the
    dimension as of processing time. New orders are appended, and only files containing an updated
    order are rewritten.
    """
    fact = warehouse.gold("fact_sales")
    paid_purchases = warehouse.silver("paid_purchases")
    dimension = warehouse.gold("dim_customers")
    build_metadata = {
        "build": [dimension.mark("refresh"), dimension.mark(LOADED_THROUGH)]
    }
    if paid_purchases.manifest().marks != build_metadata:
        all_purchases = shop.purchases.rows.drop(*ADDRESS)
        is_skewed = bool(find_hot_keys(all_purchases, ["order_id"]))
        paid_purchases.replace(
            filter_paid_orders(all_purchases, shop.payments, may_be_skewed=is_skewed),
            build_metadata,
        )

    def read_paid_purchases(order_keys: KeySet) -> DataFrame:
        candidates = paid_purchases.read_partitions(
            paid_purchases.partitions_of(order_keys.values)
        )
        return materialize(
            order_keys.rows_in(
                candidates.filter(key_range_filter(order_keys.values, "order_id"))
            )
        )

    def build_batch_lines(items: DataFrame, purchases: DataFrame) -> DataFrame:
        versions = dimension.read_partitions(dimension.partitions_of(purchases))
        keyed_purchases = point_in_time_join(purchases, versions, PERSON, SALE_DATE)
        lines = build_sale_lines(
            keyed_purchases,
            silver.parse_columns(items, ITEMS),
            shop.catalogue.select("product_id"),
        )
        return lines.select(*SALE_LINE_COLUMNS)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(fact):
            return
        order_keys = KeySet(batch.rows, "order_id")
        purchases = read_paid_purchases(order_keys)
        existing_lines = order_keys.rows_in(
            fact.read_partitions(fact.partitions_of(purchases))
        )
        existing_lines = materialize(existing_lines.select(*SALE_LINE_COLUMNS))
        order_ids = union_all(
            df.select("order_id") for df in (batch.rows, purchases, existing_lines)
        )
        hot_keys = find_hot_keys(order_ids, ["order_id"])
        # The join already co-locates a new order's lines, so only late-arriving lines are reshuffled.
        late_lines, new_lines = KeySet(existing_lines, "order_id").sift(
            build_batch_lines(batch.rows, purchases)
        )
        updated_lines = with_order_totals(new_lines, hot_keys).union(
            with_order_totals(late_lines.union(existing_lines), hot_keys)
        )
        fact.exchange_rows(
            "order_id",
            existing_lines,
            updated_lines,
            fact.partitions_of(existing_lines),
            batch.marks,
        )

    fact.ensure(FACT_SALES_SCHEMA)
    return start_stream(warehouse, "fact_sales", raw_items, process_batch, interval)


def stream_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all staged changes out of date order and return the resulting customer dimension."""
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    dimension = rebuild_customers(warehouse, shop.purchases)
    changes = Replay(shop.customer_changes, batch_arbitrarily(shop.customer_changes))
    run_replays([changes], lambda: start_customer_history(warehouse, changes.stream))
    return dimension.read()


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all order items and return the resulting sales fact table."""
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    rebuild_customers(warehouse, shop.purchases)
    items = Replay(shop.raw(ITEMS), batch_by_load_time(shop.raw(ITEMS)))
    run_replays([items], lambda: start_sales_stream(warehouse, items.stream, shop))
    return read_published_sales(warehouse)
