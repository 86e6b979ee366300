"""Unified access to the shop's tables, either read from the warehouse or derived from raw data."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.dedupe import all_not_null
from starloom.operators.frames import union_all
from starloom.operators.skew import lookup
from starloom.plans import silver
from starloom.plans.customers import Purchases, join_orders_to_customers
from starloom.plans.orders import build_order_fact
from starloom.plans.sales import (
    get_listings_with_category,
    filter_paid_orders,
    get_product_categories,
    build_sale_lines,
)
from starloom.schemas import (
    ADDRESS,
    CATALOGUE_THROUGH,
    CATEGORY,
    CUSTOMER_CHANGES_SCHEMA,
    CUSTOMERS,
    DELIVERED,
    DIM_CUSTOMERS_COLUMNS,
    INGESTED_AT,
    ITEMS,
    LOADED_THROUGH,
    NIGHTLY_SOURCES,
    ORDERS,
    PAYMENTS,
    PERSON,
    PRODUCTS,
    SALE_DATE,
    Source,
)
from starloom.session import configure_session
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

RawTableReader = Callable[[Source], DataFrame]

_SALE_COLUMNS = (
    "order_id",
    "product_id",
    "category",
    SALE_DATE,
    "product_unit_price",
    "freight_value",
)


class Shop:
    """The five Bronze tables and their downstream tables, which are derived on demand."""

    def __init__(self, read_raw: RawTableReader):
        self.raw = read_raw

    def restricted(self, condition: Column, *sources: Source) -> "Shop":
        """Return a shop with the raw rows of `sources` filtered by `condition`."""
        return Shop(
            lambda s: self.raw(s).filter(condition) if s in sources else self.raw(s)
        )

    def loaded_before(self, cutoff: date, *sources: Source) -> "Shop":
        """Return a shop with `sources` limited to rows ingested before `cutoff`."""
        return self.restricted(
            F.col(INGESTED_AT) < F.lit(cutoff).cast("timestamp"), *sources
        )

    def latest(self, source: Source) -> DataFrame:
        """Return the source's most recently ingested row per key, with typed columns."""
        return silver.get_latest_typed_rows(self.raw(source), source)

    @cached_property
    def clean_orders(self) -> DataFrame:
        return silver.delivered_orders(self.raw(ORDERS))

    @cached_property
    def payments(self) -> DataFrame:
        """All typed payments for `clean_orders`. May also include payments for other orders."""
        return silver.parse_columns(self.raw(PAYMENTS), PAYMENTS)

    @cached_property
    def clean_items(self) -> DataFrame:
        return silver.parse_columns(self.raw(ITEMS), ITEMS)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return silver.parse_columns(self.raw(CUSTOMERS), CUSTOMERS)

    @cached_property
    def catalogue(self) -> DataFrame:
        """The product ID and category of each row in the product dimension."""
        return silver.fill_missing_category(self.raw(PRODUCTS)).select(
            "product_id", CATEGORY
        )

    @cached_property
    def purchases(self) -> Purchases:
        return Purchases(self.clean_orders, self.clean_customers)

    @cached_property
    def customer_versions(self) -> DataFrame:
        """The customer dimension without its surrogate key, which requires a sort to generate."""
        return materialize(self.purchases.history().select(*DIM_CUSTOMERS_COLUMNS[1:]))

    def versioned_purchases(self, *customer_cols: str) -> DataFrame:
        """Return purchases that match a customer version, with that version's `customer_cols`.

        In a history rebuilt from purchases, each purchase with a date and a unique customer ID
        matches exactly one version, so the history is built only if other columns are requested.
        """
        if set(customer_cols) - {PERSON}:
            return self.purchases.at_versions(self.customer_versions)
        customer_orders = join_orders_to_customers(
            self.clean_orders, self.clean_customers
        )
        return customer_orders.filter(all_not_null([PERSON, SALE_DATE])).drop(*ADDRESS)

    def sales(self, *customer_cols: str) -> DataFrame:
        """Return the order, product, category, date and amounts at the grain of the sales fact.

        `customer_cols` are extra columns from the customer version valid on the purchase date.
        """
        products = get_listings_with_category(self.catalogue)
        lines = build_sale_lines(
            self.versioned_purchases(*customer_cols), self.clean_items, products
        )
        return filter_paid_orders(lines, self.payments).select(
            *_SALE_COLUMNS, *customer_cols
        )

    @property
    def fact_orders(self) -> DataFrame:
        return build_order_fact(*map(self.latest, (ORDERS, CUSTOMERS, ITEMS, PAYMENTS)))

    def delivered_orders(self, *required_cols: str) -> DataFrame:
        """Return the delivered rows of `fact_orders` with no nulls in `required_cols`."""
        return self.fact_orders.filter(
            (F.col("order_status") == DELIVERED) & all_not_null(required_cols)
        )


class RawExportShop(Shop):
    """A shop backed by raw exports, each a Parquet file or folder named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(lambda source: self._read(source.raw_table, source.raw_schema))
        self._spark = configure_session(spark)
        self._folder = folder

    def _read(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            f"{self._folder}/{table_name}.parquet"
        )

    @property
    def customer_changes(self) -> DataFrame:
        return self._read("stg_customer_changes", CUSTOMER_CHANGES_SCHEMA)

    @property
    def next_catalogue(self) -> DataFrame:
        """A later export of the raw products."""
        return self._read("raw_products_next", PRODUCTS.raw_schema)

    @property
    def landing_lines(self) -> DataFrame:
        """CSV files awaiting ingestion, archived as one row per line."""
        return self._read(
            "landing_lines", "file_name string, line_no bigint, line_text string"
        )


class PublishedShop(Shop):
    """A shop that reads the stored Silver and Gold tables of a refreshed warehouse."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(lambda source: warehouse.bronze(source.raw_table).read())
        self._warehouse = warehouse

    @property
    def customer_changes(self) -> DataFrame:
        return self._warehouse.gold("stg_customer_changes").read()

    @property
    def clean_orders(self) -> DataFrame:
        return self._warehouse.silver("clean_orders").read()

    @property
    def payments(self) -> DataFrame:
        return self._warehouse.silver("clean_order_payments").read()

    @property
    def clean_items(self) -> DataFrame:
        return self._warehouse.silver("clean_order_items").read()

    @property
    def clean_customers(self) -> DataFrame:
        return self._warehouse.silver("clean_customers").read()

    @property
    def catalogue(self) -> DataFrame:
        return (
            self._warehouse.gold("dim_products").read().select("product_id", CATEGORY)
        )

    @property
    def customer_versions(self) -> DataFrame:
        return self._warehouse.gold("dim_customers").read().drop("customer_key")

    def versioned_purchases(self, *customer_cols: str) -> DataFrame:
        return self.purchases.at_versions(self.customer_versions)

    def sales(self, *customer_cols: str) -> DataFrame:
        fact = self._warehouse.gold("fact_sales").read()
        if customer_cols:
            fact = fact.join(
                self._warehouse.gold("dim_customers").read(), "customer_key"
            )
        with_category = lookup(
            fact, get_product_categories(self.catalogue), "product_id"
        )
        return with_category.select(*_SALE_COLUMNS, *customer_cols)


def open_shop(spark: SparkSession, folder: str) -> RawExportShop | PublishedShop:
    """Return the shop for `folder`, which holds either a refreshed warehouse or raw exports."""
    warehouse = Warehouse(spark, folder)
    if warehouse.bronze(ORDERS.raw_table).exists():
        return PublishedShop(warehouse)
    return RawExportShop(spark, folder)


def max_ingested_at() -> Column:
    """Return an aggregate for the latest ingestion time, as a sortable UTC string."""
    return F.date_format(F.max(INGESTED_AT), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def get_last_load_time(raw_tables: Iterable[DataFrame]) -> str | None:
    """Return the `max_ingested_at` value across all the given tables."""
    load_times = union_all(df.select(INGESTED_AT) for df in raw_tables)
    return load_times.agg(max_ingested_at()).first()[0]


def get_load_watermarks(read_raw: RawTableReader) -> dict[str, str | None]:
    """Return the watermarks for a table that is up to date with the raw tables."""
    sources = {LOADED_THROUGH: NIGHTLY_SOURCES, CATALOGUE_THROUGH: [PRODUCTS]}
    load_times = union_all(
        read_raw(source).select(F.lit(watermark).alias("mark"), INGESTED_AT)
        for watermark in sources
        for source in sources[watermark]
    )
    return dict.fromkeys(sources) | dict(
        load_times.groupBy("mark").agg(max_ingested_at()).collect()
    )
