"""The sales fact: one row per item of a delivered and paid order.

All joins are inner, so items with no matching product, customer version or payment are dropped, and
source duplicates are preserved. Only `product_unit_price` and `freight_value` are additive: the
other measures are totals repeated on each item.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import add_amounts, with_narrow_amounts
from starloom.operators.skew import HotKeys, find_hot_keys, lookup, repeat_per_match
from starloom.operators.totals import with_group_totals
from starloom.plans.customers import Purchases
from starloom.schemas import CATEGORY, PERSON, SALE_LINE_COLUMNS


def filter_paid_orders(
    df: DataFrame, payments: DataFrame, *, may_be_skewed: bool = True
) -> DataFrame:
    """Keep rows of paid orders and add their total installments. Multiple payments cause no fan-out.

    If no order is hot, the join needs no skew handling, and payments are shuffled only once.
    """
    installment_totals = payments.groupBy("order_id").agg(
        F.sum("payment_installments").alias("total_payment_installments")
    )
    if may_be_skewed:
        return lookup(df, installment_totals, "order_id", "inner")
    return df.join(installment_totals, "order_id")


def build_sale_lines(
    purchases: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Join items to their products and purchases, keeping the columns of all three.

    Purchases are joined last, which leaves the rows partitioned by order for payments and totals.
    """
    priced_items = items.withColumnRenamed("price", "product_unit_price")
    join_purchases = partial(lookup, summary=purchases, on="order_id", how="inner")
    if products.columns == ["product_id"]:
        lines = with_narrow_amounts(
            repeat_per_match(priced_items, products, "product_id"), join_purchases
        )
    else:
        lines = join_purchases(lookup(priced_items, products, "product_id", "inner"))
    return lines.withColumn(
        "fact_id", F.concat("order_id", F.lit("-"), "order_item_id")
    )


def with_order_totals(lines: DataFrame, hot_orders: HotKeys) -> DataFrame:
    """Add order and order-product totals. `lines` must contain all lines of each of its orders."""
    price = F.col("product_unit_price")
    product_aggs = {
        "order_product_qty": F.count("*"),
        "order_product_total_sale": F.sum(price),
    }
    order_aggs = {
        "order_products_total_sale": F.sum(price),
        "order_freight_value": F.sum("freight_value"),
    }
    lines_with_totals = with_group_totals(
        lines.select(*SALE_LINE_COLUMNS),
        {("order_id", "product_id"): product_aggs, ("order_id",): order_aggs},
        hot_orders,
    )
    order_total = add_amounts(
        F.col("order_products_total_sale"), F.col("order_freight_value")
    )
    return lines_with_totals.select(
        *SALE_LINE_COLUMNS,
        *product_aggs,
        *order_aggs,
        order_total.alias("order_total_sale")
    )


def build_sales_fact(
    purchases: Purchases,
    dim_customers: DataFrame,
    items: DataFrame,
    dim_products: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Build the sixteen-column sales fact for the given purchases."""
    product_ids = dim_products.select("product_id")
    lines = build_sale_lines(purchases.at_versions(dim_customers), items, product_ids)
    order_ids = items.select("order_id").union(purchases.rows.select("order_id"))
    hot_orders = find_hot_keys(order_ids, ["order_id"])
    return with_order_totals(
        filter_paid_orders(lines, payments, may_be_skewed=bool(hot_orders)), hot_orders
    )


def with_version_start(fact_df: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Add the natural key and `valid_from` of the customer version each fact row references."""
    versions = dim_customers.select("customer_key", PERSON, "valid_from")
    joined_df = with_narrow_amounts(
        fact_df, lambda df: df.join(versions, "customer_key", "left")
    )
    return joined_df.select(*fact_df.columns, PERSON, "valid_from")


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return one `category` per product, taking the minimum if it has several."""
    return products.groupBy("product_id").agg(F.min(CATEGORY).alias("category"))


def get_listings_with_category(products: DataFrame) -> DataFrame:
    """Return the rows of `get_product_categories`, repeated once per listing of each product."""
    repeated_category = F.array_repeat(
        F.min(CATEGORY), F.count("product_id").cast("int")
    )
    grouped_df = products.groupBy("product_id").agg(repeated_category.alias("listings"))
    return grouped_df.select("product_id", F.explode("listings").alias("category"))
