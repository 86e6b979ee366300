"""Silver layer: parse, filter and impute raw tables. Duplicates are kept unless noted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.parsing import safe_timestamp
from starloom.operators.dedupe import all_not_null, resolve_duplicate_keys
from starloom.operators.quantiles import impute_medians
from starloom.operators.skew import lookup, orphan_keys, exclude_keys
from starloom.schemas import (
    CATEGORY,
    DELIVERED,
    INGESTED_AT,
    ORDERS,
    PAYMENTS,
    PRODUCT_MEASURES,
    PRODUCTS,
    UNKNOWN,
    Source,
)


def parse_columns(raw_df: DataFrame, source: Source, *extra_cols: str) -> DataFrame:
    """Select the source columns followed by `extra_cols`, parsing source timestamps and numbers."""
    parsed_cols = {name: parser(F.col(name)) for name, parser in source.parsers.items()}
    return raw_df.select(*source.columns, *extra_cols).withColumns(parsed_cols)


def is_delivered() -> Column:
    """Return whether a raw order has delivered status and a valid delivery time. Never null."""
    delivered_at = safe_timestamp(F.col("order_delivered_customer_date"))
    return F.col("order_status").eqNullSafe(DELIVERED) & delivered_at.isNotNull()


def delivered_orders(raw_orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the delivered orders, which count as sales, with typed columns."""
    return parse_columns(raw_orders.filter(is_delivered()), ORDERS, *extra_cols)


def get_rejected_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the raw rows filtered out by `delivered_orders`, adding a rejection `reason`."""
    status = F.col("order_status")
    reason = (
        F.when(status.isNull(), "status_missing")
        .when(~status.rlike(rf"(?i)\A *{DELIVERED} *\z"), "not_delivered")
        .when(status != DELIVERED, "status_spelling")
        .when(F.col("order_delivered_customer_date").isNull(), "delivery_missing")
        .otherwise("delivery_unparseable")
    )
    return raw_orders.filter(~is_delivered()).withColumn("reason", reason)


def payments_of(
    orders: DataFrame, raw_payments: DataFrame, orphans: DataFrame | None = None
) -> DataFrame:
    """Return typed payments matching `orders`. Pass `orphans` to reuse an `orphan_keys` result."""
    if orphans is None:
        orphans = orphan_keys(raw_payments, orders, "order_id")
    return parse_columns(
        exclude_keys(raw_payments.select(PAYMENTS.columns), orphans, "order_id"),
        PAYMENTS,
    )


def get_delivered_order_payments(
    raw_orders: DataFrame, raw_payments: DataFrame
) -> DataFrame:
    """Return the raw payments for delivered orders.

    `INGESTED_AT` is set to the later of the payment's ingestion time and the time its order was
    first ingested as delivered.
    """
    deliveries = (
        raw_orders.filter(is_delivered())
        .groupBy("order_id")
        .agg(F.min(INGESTED_AT).alias("delivery_loaded_at"))
    )
    matched_payments = lookup(raw_payments, deliveries, "order_id", "inner")
    return matched_payments.withColumn(
        INGESTED_AT, F.greatest(INGESTED_AT, "delivery_loaded_at")
    )


def fill_missing_category(products: DataFrame) -> DataFrame:
    """Fill null product categories with `UNKNOWN`."""
    return products.fillna({CATEGORY: UNKNOWN})


def parse_products(raw_products: DataFrame) -> DataFrame:
    """Parse product columns and fill missing categories, without imputing measures."""
    return fill_missing_category(parse_columns(raw_products, PRODUCTS))


def impute_product_measures(raw_products: DataFrame) -> DataFrame:
    """Parse products and impute missing or unparseable measures with the column median."""
    return impute_medians(parse_products(raw_products), PRODUCT_MEASURES)


def get_latest_rows(raw_df: DataFrame, source: Source, *within: str) -> DataFrame:
    """Return the latest raw row per key, with its ingestion time and the key's `copies` count.

    Rows with a null in any key column are dropped. Ties on ingestion time are broken by the raw
    string values, so the result never depends on input order. If `within` columns are given,
    rows are deduplicated separately within each group they define.
    """
    non_key_cols = [name for name in source.columns if name not in source.key]
    valid_key_df = raw_df.filter(all_not_null(source.key))
    return resolve_duplicate_keys(
        valid_key_df, [*within, *source.key], [INGESTED_AT, *non_key_cols]
    )


def get_latest_typed_rows(
    raw_df: DataFrame, source: Source, *extra_cols: str
) -> DataFrame:
    """Deduplicate with `get_latest_rows`, then parse the source columns."""
    return parse_columns(get_latest_rows(raw_df, source), source, *extra_cols)
