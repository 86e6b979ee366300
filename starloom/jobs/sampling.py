"""Sample Bronze for development, preserving customer histories and referential integrity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.skew import semi_join, lookup
from starloom.plans.shop import PublishedShop, RawTableReader, open_shop
from starloom.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PERSON, PRODUCTS
from starloom.sources.warehouse import Warehouse

_HASH_RANGE = 1_000_000

# Each entry is (source, already sampled parent that filters it, join key).
_SAMPLE_JOINS = (
    (ORDERS, CUSTOMERS, "customer_id"),
    (ITEMS, ORDERS, "order_id"),
    (PAYMENTS, ORDERS, "order_id"),
    (PRODUCTS, ITEMS, "product_id"),
)


def is_sampled(fraction: float) -> Column:
    """Return a predicate that samples customers by id hash. A larger fraction gives a superset."""
    bucket = F.pmod(F.xxhash64(PERSON), F.lit(_HASH_RANGE))
    return F.col(PERSON).isNotNull() & (bucket < round(fraction * _HASH_RANGE))


def write_sample(target: Warehouse, raw: RawTableReader, fraction: float) -> None:
    """Write a fraction of the customers and all their related rows to the target's Bronze layer."""
    target.bronze(CUSTOMERS.raw_table).replace(
        raw(CUSTOMERS).filter(is_sampled(fraction))
    )
    for source, parent, join_key in _SAMPLE_JOINS:
        parent_sample = target.bronze(parent.raw_table).read()
        target.bronze(source.raw_table).replace(
            semi_join(raw(source), parent_sample, join_key)
        )


def count_rows_per_customer(raw: RawTableReader) -> DataFrame:
    """Count customer, order, item and payment rows per unique customer, without double counting."""
    records = (
        raw(CUSTOMERS)
        .groupBy(PERSON, "customer_id")
        .agg(F.count("*").alias("customer_rows"))
    )
    orders = (
        raw(ORDERS)
        .groupBy("customer_id", "order_id")
        .agg(F.count("*").alias("order_rows"))
    )
    customer_orders = (
        records.join(orders, "customer_id")
        .groupBy(PERSON, "order_id")
        .agg(F.sum("order_rows").alias("order_rows"))
    )
    for source, name in ((ITEMS, "item_rows"), (PAYMENTS, "payment_rows")):
        counts = raw(source).groupBy("order_id").agg(F.count("*").alias(name))
        customer_orders = lookup(customer_orders, counts, "order_id")
    count_columns = ["customer_rows", "order_rows", "item_rows", "payment_rows"]
    return (
        records.unionByName(customer_orders, allowMissingColumns=True)
        .groupBy(PERSON)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns))
    )


def customer_consistent_sample(
    spark: SparkSession, folder: str, fraction: float = 0.1, target: str | None = None
) -> DataFrame:
    """Write a deterministic customer sample with all related rows, and count rows per customer."""
    sample = Warehouse.for_results(spark, target)
    if sample.location == Warehouse(spark, folder).location:
        raise ValueError("a sample would replace the tables that it is drawn from")
    write_sample(sample, open_shop(spark, folder).raw, fraction)
    return count_rows_per_customer(PublishedShop(sample).raw)
