"""Publish the Silver tables. Those that filter or join must match an independent row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dedupe import all_not_null
from starloom.operators.frames import null_cells, union_all
from starloom.operators.skew import orphan_keys
from starloom.plans import silver
from starloom.plans.shop import RawExportShop, RawTableReader
from starloom.schemas import (
    CUSTOMERS,
    INGESTED_AT,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SOURCES,
    Source,
)
from starloom.session import run_concurrently
from starloom.sources.tables import Watermarks, Table
from starloom.sources.warehouse import Warehouse


def _publish(
    table: Table,
    df: DataFrame,
    marks: Watermarks | None,
    expected_rows: int | None = None,
) -> Table:
    table.replace(df, {**(marks or {}), "expected_rows": expected_rows}, expected_rows)
    return table


def publish_orders(
    warehouse: Warehouse, raw: RawTableReader, marks: Watermarks | None = None
) -> Table:
    """Publish `clean_orders`: the delivered orders that have a valid delivery time."""
    expected_rows = raw(ORDERS).filter(silver.is_delivered()).count()
    df = silver.delivered_orders(raw(ORDERS))
    return _publish(warehouse.silver("clean_orders"), df, marks, expected_rows)


def publish_payments(
    warehouse: Warehouse, raw: RawTableReader, marks: Watermarks | None = None
) -> Table:
    """Publish `clean_order_payments`: the payments for the published `clean_orders`."""
    orders = warehouse.silver("clean_orders").read()
    orphans = orphan_keys(raw(PAYMENTS), orders, "order_id")
    orphan_row_count = orphans.agg(F.sum("uses")).first()[0] or 0
    expected_rows = raw(PAYMENTS).dropna(subset="order_id").count() - orphan_row_count
    df = silver.payments_of(orders, raw(PAYMENTS), orphans)
    return _publish(warehouse.silver("clean_order_payments"), df, marks, expected_rows)


def publish_products(
    warehouse: Warehouse, raw: RawTableReader, marks: Watermarks | None = None
) -> Table:
    """Publish `clean_products`: the catalogue with missing values imputed."""
    df = silver.impute_product_measures(raw(PRODUCTS))
    return _publish(
        warehouse.silver("clean_products"), df, marks, raw(PRODUCTS).count()
    )


def publish_items(
    warehouse: Warehouse, raw: RawTableReader, marks: Watermarks | None = None
) -> Table:
    """Publish `clean_order_items`: all order items, with typed columns."""
    return _publish(
        warehouse.silver("clean_order_items"),
        silver.parse_columns(raw(ITEMS), ITEMS),
        marks,
    )


def publish_customers(
    warehouse: Warehouse, raw: RawTableReader, marks: Watermarks | None = None
) -> Table:
    """Publish `clean_customers`: all customer records as received."""
    df = silver.parse_columns(raw(CUSTOMERS), CUSTOMERS)
    return _publish(warehouse.silver("clean_customers"), df, marks)


# Tables within a stage are independent. Orders run first, in their own stage: payments are filtered
# by them, and no other table should be updated if they fail validation.
SILVER_STAGES = (
    {ORDERS: publish_orders},
    {
        PAYMENTS: publish_payments,
        PRODUCTS: publish_products,
        ITEMS: publish_items,
        CUSTOMERS: publish_customers,
    },
)


def publish_silver(warehouse: Warehouse, raw: RawTableReader) -> None:
    """Publish all five tables. A table that fails validation stays unchanged and aborts the run."""
    for stage in SILVER_STAGES:
        run_concurrently(
            warehouse.spark, lambda publish: publish(warehouse, raw), stage.values()
        )


def quarantine_orders(warehouse: Warehouse, raw: RawTableReader) -> Table:
    """Quarantine the raw orders that Silver drops, each with its rejection reason."""
    table = warehouse.quarantine("rejected_orders")
    table.replace(silver.get_rejected_orders(raw(ORDERS)))
    return table


def publish_latest_rows(
    warehouse: Warehouse, raw: RawTableReader, source: Source
) -> Table:
    """Publish `latest_<source>`, one typed row per key, and quarantine rows with a null key.

    The table is published only if the retained, superseded and quarantined row counts reconcile
    with the raw table.
    """
    table = warehouse.silver(f"latest_{source.name}")
    quarantine_table = warehouse.quarantine(f"keyless_{source.name}")
    quarantine_table.replace(raw(source).filter(~all_not_null(source.key)))
    table.replace(
        silver.get_latest_typed_rows(raw(source), source, "copies", INGESTED_AT),
        expected_rows=raw(source).count() - quarantine_table.read().count(),
        stands_for="copies",
    )
    return table


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and publish delivered orders with a valid delivery time, validating the row count."""
    return publish_orders(
        Warehouse.temporary(spark), RawExportShop(spark, folder).raw
    ).read()


def clean_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and publish the payments for Silver orders, validating the row count."""
    warehouse = Warehouse.temporary(spark)
    raw = RawExportShop(spark, folder).raw
    publish_orders(warehouse, raw)
    return publish_payments(warehouse, raw).read()


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the catalogue with median-imputed measures, validating the row count."""
    return publish_products(
        Warehouse.temporary(spark), RawExportShop(spark, folder).raw
    ).read()


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and publish all order items."""
    return publish_items(
        Warehouse.temporary(spark), RawExportShop(spark, folder).raw
    ).read()


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the customer and address recorded with each order, without lineage columns."""
    return publish_customers(
        Warehouse.temporary(spark), RawExportShop(spark, folder).raw
    ).read()


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all five Silver tables and report their raw, expected and published row counts."""
    warehouse = Warehouse.temporary(spark)
    raw = RawExportShop(spark, folder).raw
    publish_silver(warehouse, raw)

    def summarize_source(source: Source) -> DataFrame:
        table = warehouse.silver(source.clean_table)
        df = table.read()
        expected_rows = table.mark("expected_rows")
        return df.agg(F.count("*").alias("published_rows"), null_cells(df)).select(
            F.lit(source.clean_table).alias("table_name"),
            raw(source).agg(F.count("*")).scalar().alias("raw_rows"),
            F.lit(expected_rows).cast("bigint").alias("expected_rows"),
            "published_rows",
            "null_cells",
            F.lit(expected_rows is not None).alias("gated"),
        )

    return union_all(map(summarize_source, SOURCES))


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the orders that Silver drops, and list them with their source file and reason."""
    df = quarantine_orders(
        Warehouse.temporary(spark), RawExportShop(spark, folder).raw
    ).read()
    return df.select(
        "order_id",
        "order_status",
        "order_delivered_customer_date",
        "_source_file",
        "reason",
    )


def silver_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each source's latest row per key, and return the items with their `copies` count."""
    warehouse = Warehouse.temporary(spark)
    raw = RawExportShop(spark, folder).raw
    run_concurrently(
        spark, lambda source: publish_latest_rows(warehouse, raw, source), SOURCES
    )
    return warehouse.silver(f"latest_{ITEMS.name}").read().drop(INGESTED_AT)
