"""Revenue by location, time and category. Missing or unparseable prices count as zero revenue."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.money import null_to_zero, safe_divide, subtract_amounts
from starloom.operators.cube import cube_with_distinct_counts
from starloom.plans.shop import open_shop
from starloom.schemas import PERSON, SALE_DATE

_LOCATION_COLUMNS = ("customer_state", "customer_city")


def units_and_revenue() -> tuple[Column, Column]:
    """Return the standard `units` and `revenue` aggregate expressions for sales."""
    return F.count("*").alias("units"), null_to_zero(F.sum("product_unit_price")).alias(
        "revenue"
    )


def purchase_month(date_col: str = SALE_DATE) -> Column:
    """Truncate the purchase date to the first day of its month."""
    return F.trunc(date_col, "month").alias("purchase_month")


def revenue_by_city_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute revenue to each customer's city at purchase time and to their current city.

    The difference is the error that a customer dimension without history would introduce.
    """
    shop = open_shop(spark, folder)
    current = shop.customer_versions.filter(
        F.col("is_current") & F.col("valid_from").isNotNull()
    )
    attributed = (
        shop.sales(PERSON, *_LOCATION_COLUMNS)
        .groupBy(PERSON, F.struct(*_LOCATION_COLUMNS).alias("then"))
        .agg(*units_and_revenue())
        .join(current.select(PERSON, F.struct(*_LOCATION_COLUMNS).alias("now")), PERSON)
        .select(
            "units",
            "revenue",
            F.posexplode(F.array("then", "now")).alias("way", "place"),
        )
    )
    totals = (
        F.sum(F.when(F.col("way") == pos, F.col(measure)).otherwise(0)).alias(
            f"{measure}_{label}"
        )
        for pos, label in enumerate(["at_purchase", "current"])
        for measure in ("units", "revenue")
    )
    return attributed.groupBy(
        *(F.col("place")[name].alias(name) for name in _LOCATION_COLUMNS)
    ).agg(*totals)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Cube sales by month, state and category, with exact distinct order and customer counts.

    `grouping_level` is a bitmask of the rolled-up dimensions (4 for month, 2 for state, 1 for
    category), which distinguishes a subtotal from a row whose state is actually null.
    """
    sales = (
        open_shop(spark, folder)
        .sales(PERSON, "customer_state")
        .select("*", purchase_month())
    )
    cube = cube_with_distinct_counts(
        sales,
        ["purchase_month", "customer_state", "category"],
        sums={
            "units": F.lit(1),
            "goods_value": F.col("product_unit_price"),
            "freight_value": F.col("freight_value"),
        },
        distinct={"order_count": "order_id", "customer_count": PERSON},
    )
    return cube.select(
        *cube.columns[:4],
        "units",
        "order_count",
        "customer_count",
        "goods_value",
        "freight_value",
    )


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue per category, with rolling 7-day and month-to-date totals.

    Year-over-year growth is measured against the day 52 weeks earlier.
    """
    sales = open_shop(spark, folder).sales()
    daily_sales = sales.groupBy("category", SALE_DATE).agg(*units_and_revenue())
    day_window = Window.partitionBy("category").orderBy(F.unix_date(SALE_DATE))
    month_window = Window.partitionBy("category", F.trunc(SALE_DATE, "month")).orderBy(
        SALE_DATE
    )
    revenue = F.col("revenue")
    prior_year = F.col("revenue_year_before")
    return daily_sales.select(
        "category",
        SALE_DATE,
        revenue,
        F.sum(revenue).over(day_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        F.sum(revenue).over(month_window).alias("revenue_month_to_date"),
        null_to_zero(F.sum(revenue).over(day_window.rangeBetween(-364, -364))).alias(
            "revenue_year_before"
        ),
    ).withColumn(
        "growth", safe_divide(subtract_amounts(revenue, prior_year), prior_year)
    )
