"""Clean and aggregate a stream of raw orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.skew import semi_join
from starloom.plans import silver
from starloom.plans.shop import RawExportShop
from starloom.schemas import INGESTED_AT, ORDERS
from starloom.sources.warehouse import Warehouse
from starloom.streaming.replay import Replay, batch_by_load_time, run_replays
from starloom.streaming.sinks import MicroBatch, start_stream


def start_order_cleaning(
    warehouse: Warehouse, raw_orders: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate valid delivered orders into `distinct_orders` and quarantine rejected rows.

    Duplicates can arrive arbitrarily late, so no watermark could safely expire deduplication state.
    The table itself serves as that state: duplicates share a delivery time, so each batch reads
    only its own delivery date partitions and compares only rows with matching order IDs.
    """
    table = warehouse.silver("distinct_orders")
    quarantine = warehouse.quarantine("rejected_orders")

    def get_valid_orders(df: DataFrame) -> DataFrame:
        delivery_date = F.to_date("order_delivered_customer_date")
        return silver.delivered_orders(df).withColumn("delivery_date", delivery_date)

    def commit_batch(batch: MicroBatch) -> None:
        batch.append_to(quarantine, silver.get_rejected_orders(batch.rows))
        incoming_df = get_valid_orders(batch.rows)
        existing_df = table.read_partitions(table.partitions_of(incoming_df))
        matched_df = semi_join(existing_df, incoming_df, "order_id", nulls_match=True)
        batch.append_to(table, incoming_df.distinct().subtract(matched_df))

    table.ensure(get_valid_orders(raw_orders).schema)
    return start_stream(
        warehouse, "distinct_orders", raw_orders, commit_batch, interval
    )


def _aggregate_weekly_windows(daily_counts_df: DataFrame) -> DataFrame:
    return (
        daily_counts_df.groupBy(F.window("day", "7 days", "1 day"))
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.sum("late_rows").alias("late_rows"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "order_rows",
            "late_rows",
        )
    )


def start_order_volume(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    late_after_days: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `order_volume`: delivered order counts per 7-day sliding window of purchase time.

    Rows ingested more than `late_after_days` after purchase are counted separately, not dropped, so
    there is no watermark. State holds one row per calendar day, rolled up into weekly windows.
    """
    table = warehouse.gold("order_volume")
    purchased_at = F.col("order_purchase_timestamp")
    is_late = F.col(INGESTED_AT) > purchased_at + F.make_dt_interval(
        F.lit(late_after_days)
    )
    daily_counts_df = (
        silver.delivered_orders(raw_orders, INGESTED_AT)
        .filter(purchased_at.isNotNull())
        .groupBy(F.date_trunc("day", purchased_at).alias("day"))
        .agg(
            F.count_if(~is_late).alias("order_rows"),
            F.count_if(is_late).alias("late_rows"),
        )
    )

    def commit_batch(batch: MicroBatch) -> None:
        table.replace(_aggregate_weekly_windows(batch.rows), batch.marks)

    table.ensure(_aggregate_weekly_windows(daily_counts_df).schema)
    return start_stream(
        warehouse, "order_volume", daily_counts_df, commit_batch, interval, "complete"
    )


def _create_order_replay(spark: SparkSession, folder: str) -> Replay:
    raw_orders = RawExportShop(spark, folder).raw(ORDERS)
    return Replay(raw_orders, batch_by_load_time(raw_orders))


def stream_clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all raw orders and return the deduplicated delivered orders."""
    warehouse = Warehouse.temporary(spark)
    replay = _create_order_replay(spark, folder)
    run_replays([replay], lambda: start_order_cleaning(warehouse, replay.stream))
    return warehouse.silver("distinct_orders").read().drop("delivery_date")


def stream_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all raw orders; count on-time and late-ingested delivered orders per sliding week."""
    warehouse = Warehouse.temporary(spark)
    replay = _create_order_replay(spark, folder)
    run_replays([replay], lambda: start_order_volume(warehouse, replay.stream))
    return warehouse.gold("order_volume").read()
