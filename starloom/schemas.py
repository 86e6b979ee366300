"""The shop's data model: the five source schemas and the star schema built from them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starloom.functions.parsing import safe_decimal, safe_integer, safe_timestamp
from starloom.operators.history import VALIDITY_COLUMNS, DimensionSpec

Parser = Callable[[Column], Column]

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
# Watermarks recording the latest nightly load and catalogue load that a table reflects.
LOADED_THROUGH = "loaded_through"
CATALOGUE_THROUGH = "catalogue_through"


@dataclass(frozen=True, eq=False)
class Source:
    """A source feed of text records. `key` is a logical key that the feed does not enforce."""

    name: str
    key: tuple[str, ...]
    fields: Mapping[str, Parser | None]
    """Column names in table order, each mapped to its parser, or to None if it stays a string."""

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def surplus_table(self) -> str:
        return f"surplus_{self.name}"

    @property
    def clean_table(self) -> str:
        return f"clean_{self.name}"

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def parsers(self) -> dict[str, Parser]:
        return {name: parser for name, parser in self.fields.items() if parser}

    @property
    def raw_schema(self) -> StructType:
        string_schema = StructType(
            [StructField(name, StringType()) for name in self.fields]
        )
        return string_schema.add(INGESTED_AT, TimestampType()).add(
            SOURCE_FILE, StringType()
        )


ORDERS = Source(
    "orders",
    key=("order_id",),
    fields={
        "order_id": None,
        "customer_id": None,
        "order_status": None,
        "order_purchase_timestamp": safe_timestamp,
        "order_delivered_customer_date": safe_timestamp,
        "order_estimated_delivery_date": safe_timestamp,
    },
)
ITEMS = Source(
    "order_items",
    key=("order_id", "order_item_id"),
    fields={
        "order_id": None,
        "order_item_id": None,
        "product_id": None,
        "shipping_limit_date": safe_timestamp,
        "price": safe_decimal,
        "freight_value": safe_decimal,
    },
)
CUSTOMERS = Source(
    "customers",
    key=("customer_id",),
    fields={
        "customer_id": None,
        "customer_unique_id": None,
        "customer_zip_code_prefix": None,
        "customer_city": None,
        "customer_state": None,
    },
)
PRODUCTS = Source(
    "products",
    key=("product_id",),
    fields={
        "product_id": None,
        "product_category_name": None,
        "product_weight_g": safe_decimal,
        "product_length_cm": safe_decimal,
        "product_height_cm": safe_decimal,
        "product_width_cm": safe_decimal,
    },
)
PAYMENTS = Source(
    "order_payments",
    key=("order_id", "payment_sequential"),
    fields={
        "order_id": None,
        "payment_sequential": safe_integer,
        "payment_type": None,
        "payment_installments": safe_integer,
        "payment_value": safe_decimal,
    },
)
SOURCES = (ORDERS, ITEMS, CUSTOMERS, PRODUCTS, PAYMENTS)
# These are loaded incrementally each night, whereas the catalogue is always a full snapshot.
NIGHTLY_SOURCES = (ORDERS, CUSTOMERS, ITEMS, PAYMENTS)

CATEGORY = "product_category_name"
PRODUCT_MEASURES = tuple(PRODUCTS.parsers)
DELIVERED = "delivered"
UNKNOWN = "unknown"

# customer_id is generated per order; this column identifies a customer across orders.
PERSON = "customer_unique_id"
ZIP, CITY, STATE = ADDRESS = (
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)
CUSTOMER_DIMENSION = DimensionSpec(
    surrogate_key="customer_key", natural_key=PERSON, attributes=(CITY, STATE, ZIP)
)
DIM_CUSTOMERS_COLUMNS = ("customer_key", PERSON, *ADDRESS, *VALIDITY_COLUMNS)
CUSTOMER_CHANGES_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (PERSON, *ADDRESS)]
).add("change_date", DateType())

SALE_DATE = "order_purchase_date"
_AMOUNT = DecimalType(38, 9)
_SALE_LINE_TYPES = {
    "fact_id": StringType(),
    "order_id": StringType(),
    "order_item_id": StringType(),
    "customer_key": LongType(),
    "product_id": StringType(),
    "order_status": StringType(),
    SALE_DATE: DateType(),
    "order_delivered_date": DateType(),
    "total_payment_installments": LongType(),
    "freight_value": _AMOUNT,
    "product_unit_price": _AMOUNT,
}
_ORDER_TOTAL_TYPES = {
    "order_product_qty": LongType(),
    "order_product_total_sale": _AMOUNT,
    "order_products_total_sale": _AMOUNT,
    "order_freight_value": _AMOUNT,
    "order_total_sale": _AMOUNT,
}
SALE_LINE_COLUMNS = tuple(_SALE_LINE_TYPES)
FACT_SALES_SCHEMA = StructType(
    [StructField(*c) for c in (_SALE_LINE_TYPES | _ORDER_TOTAL_TYPES).items()]
)
