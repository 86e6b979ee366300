"""Join a payment stream to an order stream within a load-time window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom.functions.money import AMOUNT_TYPE
from starloom.functions.parsing import safe_decimal, safe_integer
from starloom.operators.frames import single_row_df
from starloom.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    semi_join,
    lookup,
)
from starloom.plans.shop import RawExportShop, get_last_load_time
from starloom.schemas import INGESTED_AT, ORDERS, PAYMENTS, SOURCE_FILE
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming.replay import Replay, batch_by_load_time, run_replays
from starloom.streaming.sinks import MicroBatch, start_stream

MATCH_DAYS = 30
DEFAULT_DISORDER_DAYS = 1

_MILLISECONDS_PER_DAY = 86_400_000
_MATCH_SCHEMA = (
    StructType()
    .add("order_id", "string")
    .add("payment_sequential", "long")
    .add("payment_value", AMOUNT_TYPE)
    .add("payment_loaded_at", "timestamp")
    .add("order_status", "string")
    .add("order_loaded_at", "timestamp")
    .add("is_matched", "boolean")
)


def heartbeat(template_df: DataFrame, load_time: Column) -> DataFrame:
    """Build a heartbeat row with the schema of `template_df` that advances a stream to `load_time`.

    A payment expires only after both streams have advanced past it, so an idle stream should send
    a heartbeat with the current time. A null source file distinguishes heartbeats from data rows.
    """
    heartbeat_df = single_row_df(template_df.sparkSession).select(
        F.lit("heartbeat").alias("order_id"), load_time.alias(INGESTED_AT)
    )
    return template_df.limit(0).unionByName(
        heartbeat_df.dropna(), allowMissingColumns=True
    )


def _salt_keys(
    df: DataFrame, salted_keys: HotKeys, replicated_keys: HotKeys, salts: int
) -> DataFrame:
    """Hash `salted_keys` rows into `own_salt`; replicate `replicated_keys` per `other_salt`."""
    row_hash = F.xxhash64(*df.columns, F.spark_partition_id())
    own_salt = F.when(salted_keys.contains_row(), F.pmod(row_hash, F.lit(salts)))
    max_salt = (
        F.when(replicated_keys.contains_row(), salts - 1).otherwise(0).cast("bigint")
    )
    salted_df = df.withColumn("own_salt", own_salt.otherwise(0))
    return salted_df.withColumn("other_salt", F.explode(F.sequence(F.lit(0), max_salt)))


def _deduplicate_salted_matches(
    joined_df: DataFrame, replicated_keys: HotKeys, salts: int
) -> DataFrame:
    """Emit a replicated payment as unmatched once, and only if it is unmatched for every salt."""
    is_unmatched_replica = replicated_keys.contains_row() & ~F.col("is_matched")
    candidates_df = joined_df.filter(is_unmatched_replica).withColumn(
        "sought", F.struct("order_id", "payment_loaded_at")
    )
    unmatched_keys_df = (
        candidates_df.groupBy("sought")
        .agg(F.count_distinct("other_salt").alias("salts"))
        .filter(F.col("salts") == salts)
    )
    unmatched_df = semi_join(
        candidates_df.filter(F.col("other_salt") == 0), unmatched_keys_df, "sought"
    )
    return (
        joined_df.filter(~is_unmatched_replica)
        .unionByName(unmatched_df.drop("sought"))
        .drop("other_salt")
    )


def _is_within_match_window() -> Column:
    payment_loaded_at = F.col("payment_loaded_at")
    tolerance = F.make_dt_interval(F.lit(MATCH_DAYS))
    return F.col("order_loaded_at").between(
        payment_loaded_at - tolerance, payment_loaded_at + tolerance
    )


def _split_payments_and_orders(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined DataFrame into payment rows and order rows."""
    payments_df = df.dropna(subset="payment_loaded_at").drop(
        "order_status", "order_loaded_at"
    )
    orders_df = df.dropna(subset="order_loaded_at")
    return payments_df, orders_df.select(
        "order_id", "order_status", "order_loaded_at", "is_new"
    )


def _get_pending_rows(df: DataFrame, cutoff: Column) -> DataFrame:
    """Return rows that can still match (at or after `cutoff`), updating payments' `was_matched`."""
    payments_df, orders_df = _split_payments_and_orders(df)
    pending_payments_df = payments_df.filter(F.col("payment_loaded_at") >= cutoff)
    candidate_orders_df = orders_df.filter(
        F.col("order_loaded_at") >= cutoff - F.make_dt_interval(F.lit(MATCH_DAYS))
    )
    join_keys = ["order_id", "payment_loaded_at"]
    match_flags_df = (
        pending_payments_df.select(*join_keys)
        .distinct()
        .join(
            candidate_orders_df.select("order_id", "order_loaded_at").distinct(),
            "order_id",
        )
        .groupBy(*join_keys)
        .agg(F.bool_or(_is_within_match_window()).alias("found"))
    )
    flagged_payments_df = lookup(
        pending_payments_df, match_flags_df, join_keys
    ).withColumn("was_matched", F.greatest("was_matched", "found"))
    pending_df = flagged_payments_df.unionByName(
        candidate_orders_df.filter(F.col("order_loaded_at") >= cutoff), True
    )
    return pending_df.drop("found", "is_new")


def start_payment_matching(
    warehouse: Warehouse,
    raw_payments: DataFrame,
    raw_orders: DataFrame,
    hot_in_payments: HotKeys = NO_HOT_KEYS,
    hot_in_orders: HotKeys = NO_HOT_KEYS,
    salts: int = 1,
    interval: str | None = None,
    disorder_days: int = DEFAULT_DISORDER_DAYS,
) -> StreamingQuery:
    """Join each payment to its order's rows loaded within 30 days and append to `payment_matches`.

    Unmatched payments are emitted once the watermark rules out a match, and rows that can no longer
    match are evicted from state. Rows arriving `disorder_days` or more behind both streams are too
    late to match and are quarantined in `late_order_payments` or `late_orders`.

    State is a table of pending rows that each batch is joined to in bulk, so a row that arrives and
    expires within one batch is never stored. Known hot order keys on either side are salted across
    `salts` partitions.
    """
    spark = warehouse.spark
    table = warehouse.silver("payment_matches")
    state_table = Table(
        spark, "waiting", f"{warehouse.location}/_streams/payment_matches_waiting"
    )
    input_streams = {
        PAYMENTS: raw_payments,
        ORDERS: raw_orders.filter(F.col("order_id").isNotNull()),
    }
    tagged_dfs = [
        df.select(F.struct("*").alias(source.name))
        for source, df in input_streams.items()
    ]
    stream_df = tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)
    columns_by_source = {
        PAYMENTS: [
            safe_integer(F.col("payment_sequential")).alias("payment_sequential"),
            safe_decimal(F.col("payment_value")).alias("payment_value"),
            F.col(INGESTED_AT).alias("payment_loaded_at"),
            F.lit(False).alias("was_matched"),
        ],
        ORDERS: ["order_status", F.col(INGESTED_AT).alias("order_loaded_at")],
    }

    def compute_watermark(max_load_times: list[int], delay_days: int) -> Column:
        return F.timestamp_millis(
            F.lit(min(max_load_times) - delay_days * _MILLISECONDS_PER_DAY)
        )

    def match_payments(df: DataFrame, cutoff: Column) -> DataFrame:
        """Return matches involving a new row, plus payments before `cutoff` that never matched."""
        payments_df, orders_df = _split_payments_and_orders(df)
        salted_payments_df = _salt_keys(
            payments_df, hot_in_payments, hot_in_orders, salts
        ).alias("payment")
        salted_orders_df = _salt_keys(
            orders_df, hot_in_orders, hot_in_payments, salts
        ).alias("order")
        join_condition = (
            (F.col("payment.order_id") == F.col("order.order_id"))
            & (F.col("payment.own_salt") == F.col("order.other_salt"))
            & (F.col("payment.other_salt") == F.col("order.own_salt"))
            & _is_within_match_window()
        )
        is_matched = F.col("order_loaded_at").isNotNull()
        is_new_pair = F.col("payment.is_new") | F.col("order.is_new")
        is_expired_unmatched = ~F.col("was_matched") & (
            F.col("payment_loaded_at") < cutoff
        )
        joined_df = (
            salted_payments_df.join(salted_orders_df, join_condition, "left")
            .filter(F.when(is_matched, is_new_pair).otherwise(is_expired_unmatched))
            .withColumn("is_matched", is_matched)
            .select("payment.order_id", *_MATCH_SCHEMA.names[1:], "payment.other_salt")
        )
        return _deduplicate_salted_matches(
            materialize(joined_df) if hot_in_orders else joined_df, hot_in_orders, salts
        )

    def commit_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            return
        max_load_times, on_time_dfs = table.mark("clocks", [0, 0]), []
        is_late = F.col(INGESTED_AT) <= compute_watermark(max_load_times, disorder_days)
        for source in input_streams:
            df = batch.rows.select(f"{source.name}.*").dropna(subset=SOURCE_FILE)
            batch.append_to(
                warehouse.quarantine(f"late_{source.name}"), df.filter(is_late)
            )
            on_time_dfs.append(
                df.filter(~is_late).select("order_id", *columns_by_source[source])
            )
        df = (
            on_time_dfs[0]
            .unionByName(on_time_dfs[1], True)
            .withColumn("is_new", F.lit(True))
        )
        if state_version := table.mark("waiting"):
            df = df.unionByName(
                state_table.read(state_version).withColumn("is_new", F.lit(False))
            )

        max_time_exprs = (
            F.max(F.unix_millis(f"{source.name}.{INGESTED_AT}"))
            for source in input_streams
        )
        max_load_times = [
            max(old, new or 0)
            for old, new in zip(max_load_times, batch.rows.agg(*max_time_exprs).first())
        ]
        cutoff = compute_watermark(max_load_times, disorder_days + MATCH_DAYS)
        # New state applies only once the output commit records its version, so retries are safe.
        state_table.replace(_get_pending_rows(df, cutoff))
        watermarks = {
            **batch.marks,
            "clocks": max_load_times,
            "waiting": state_table.manifest().version,
        }
        table.append(match_payments(df, cutoff), watermarks)
        state_table.purge()

    table.ensure(_MATCH_SCHEMA)
    if table.mark("clocks") and not table.mark("waiting"):
        raise ValueError(f"{table.name} has no table of waiting rows to go on from")
    return start_stream(warehouse, "payment_matches", stream_df, commit_batch, interval)


def stream_order_payment_match(spark: SparkSession, folder: str) -> DataFrame:
    """Replay both streams and return each payment joined to its order rows or flagged unmatched."""
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    raw_dfs = [
        shop.raw(PAYMENTS),
        shop.raw(ORDERS).filter(F.col("order_id").isNotNull()),
    ]
    batch_id_col = batch_by_load_time(*raw_dfs)
    # End each stream with a heartbeat late enough to flush all pending payments.
    flush_delay = F.make_dt_interval(F.lit(MATCH_DAYS + DEFAULT_DISORDER_DAYS + 1))
    end_time = F.lit(get_last_load_time(raw_dfs)).cast("timestamp") + flush_delay
    replays = [
        Replay(df.union(heartbeat(df, end_time)), batch_id_col) for df in raw_dfs
    ]
    streams = [replay.stream for replay in replays]
    hot_keys = [find_hot_keys(df, ["order_id"]) for df in raw_dfs]
    salts = get_shuffle_partitions(spark)
    run_replays(
        replays, lambda: start_payment_matching(warehouse, *streams, *hot_keys, salts)
    )
    return warehouse.silver("payment_matches").read()
