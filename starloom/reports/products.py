"""Product revenue, freight cost and price history reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.money import (
    is_below_percent,
    null_to_zero,
    safe_divide,
    subtract_amounts,
)
from starloom.operators.history import VALIDITY_COLUMNS, daily_history
from starloom.operators.ordered import SlicedGroups
from starloom.operators.skew import lookup
from starloom.plans import silver
from starloom.plans.shop import open_shop
from starloom.reports.revenue import purchase_month, units_and_revenue
from starloom.schemas import PRODUCTS
from starloom.sources.scratch import materialize

# Exclusive upper bound of each weight band, in grams.
WEIGHT_BANDS = {"light": 500, "medium": 2_000, "heavy": 10_000}


def top_products_by_category(
    spark: SparkSession, folder: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by revenue per category and month, with their revenue share."""
    keys = ["purchase_month", "category"]
    product_revenue = materialize(
        open_shop(spark, folder)
        .sales()
        .groupBy(purchase_month(), "category", "product_id")
        .agg(*units_and_revenue())
    )
    totals = product_revenue.groupBy(*keys).agg(F.sum("revenue").alias("total"))
    # With the rank as the only window function, Spark applies the group limit before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("revenue"), "product_id")
    )
    share = safe_divide(F.col("revenue"), F.col("total")).alias("revenue_share")
    return (
        product_revenue.withColumn("product_rank", rank)
        .filter(F.col("product_rank") <= top_n)
        .join(totals, keys)
        .select(*keys, "product_rank", "product_id", "units", "revenue", share)
    )


def product_abc_classes(
    spark: SparkSession, folder: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each catalogue product an ABC class by the revenue share of higher-ranked products."""
    shop = open_shop(spark, folder)
    products = materialize(
        shop.catalogue.select("product_id")
        .dropna()
        .distinct()
        .join(
            shop.sales().groupBy("product_id").agg(*units_and_revenue()),
            "product_id",
            "left",
        )
        .withColumns(
            {"units": F.coalesce("units", F.lit(0)), "revenue": null_to_zero("revenue")}
        )
    )
    revenue, total = F.col("revenue"), F.col("total")
    ranking = SlicedGroups(
        products.filter(revenue > 0), [], [revenue.desc(), "product_id"]
    )
    ranking.add_running_sum("revenue_rank", F.lit(1))
    ranking.add_running_sum("so_far", revenue)
    ranking.add_total("total", revenue)
    preceding_revenue = subtract_amounts(F.col("so_far"), revenue)
    abc_class = (
        F.when(is_below_percent(preceding_revenue, a_percent, total), "A")
        .when(is_below_percent(preceding_revenue, b_percent, total), "B")
        .otherwise("C")
    )
    ranked_products = ranking.rows.select(
        *products.columns,
        "revenue_rank",
        safe_divide(F.col("so_far"), total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
    unranked_products = products.filter(revenue <= 0).withColumn(
        "abc_class", F.lit("none")
    )
    return ranked_products.unionByName(unranked_products, allowMissingColumns=True)


def freight_by_weight_band(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate freight by weight band and destination state, without imputing missing weights."""
    shop = open_shop(spark, folder)
    weights = (
        silver.parse_products(shop.raw(PRODUCTS))
        .groupBy("product_id")
        .agg(F.max("product_weight_g").alias("grams"))
        .filter(F.col("grams") > 0)
    )
    grams = F.col("grams")
    freight = F.col("freight_value")
    band = F.coalesce(
        F.when(grams.isNull(), "unknown"),
        *(
            F.when(grams < upper_bound, name)
            for name, upper_bound in WEIGHT_BANDS.items()
        ),
        F.lit("bulky"),
    )
    return (
        lookup(
            shop.sales("customer_state").filter(freight.isNotNull()),
            weights,
            "product_id",
        )
        .groupBy(band.alias("weight_band"), "customer_state")
        .agg(
            F.count("*").alias("units"),
            F.count_if(freight == 0).alias("free_units"),
            F.sum(freight).alias("freight_value"),
            (safe_divide(F.sum(freight), F.sum(grams)) * 1_000).alias("freight_per_kg"),
        )
    )


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 price history for each product.

    Each day uses its most frequent price, with ties broken by the highest price.
    """
    shop = open_shop(spark, folder)
    modal_price = F.max(F.struct("count", "price"))["price"]
    daily_prices = (
        shop.clean_items.join(shop.clean_orders, "order_id")
        .groupBy(
            "product_id", F.to_date("order_purchase_timestamp").alias("day"), "price"
        )
        .count()
        .dropna()
        .groupBy("product_id", "day")
        .agg(modal_price.alias("price"), F.sum("count").alias("units"))
    )
    versions = daily_history(
        daily_prices, "product_id", "day", tracked=["price"], summed=["units"]
    )
    return versions.select("product_id", *VALIDITY_COLUMNS, "price", "units")
