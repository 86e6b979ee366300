"""Profile Bronze values and detect parse failures and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import AMOUNT_TYPE, is_below_percent
from starloom.operators.frames import single_row_df, union_all
from starloom.operators.quantiles import approximate_percentiles, exact_percentiles
from starloom.operators.skew import lookup
from starloom.plans import silver
from starloom.plans.shop import open_shop
from starloom.schemas import ITEMS, PAYMENTS, PRODUCTS, SOURCES, Source
from starloom.session import run_concurrently

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def typing_loss_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report null, unparseable and parsed counts and the top invalid value per parsed column."""
    shop = open_shop(spark, folder)

    def classify_value(source: Source, name: str) -> Column:
        text = F.col(name)
        return F.struct(
            F.lit(source.raw_table).alias("table_name"),
            F.lit(name).alias("column_name"),
            text.isNull().alias("is_missing"),
            F.when(source.parsers[name](text).isNull(), text).alias("bad_text"),
        )

    def get_parse_outcomes(source: Source) -> DataFrame:
        # A placeholder row with weight 0 keeps an empty table's columns in the report.
        placeholder = single_row_df(spark).select(F.lit(0).alias("rows"))
        raw_df = shop.raw(source).select(*source.parsers, F.lit(1).alias("rows"))
        outcomes = F.array(*(classify_value(source, name) for name in source.parsers))
        return raw_df.unionByName(placeholder, allowMissingColumns=True).select(
            F.inline(outcomes), "rows"
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_unparseable = F.col("bad_text").isNotNull()
    most_frequent = F.min(F.when(is_unparseable, F.struct(-F.col("rows"), "bad_text")))
    return (
        union_all(get_parse_outcomes(source) for source in SOURCES if source.parsers)
        .groupBy("table_name", "column_name", "is_missing", "bad_text")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            count_rows_where(F.col("is_missing")).alias("missing_count"),
            count_rows_where(is_unparseable).alias("unparseable_count"),
            count_rows_where(~F.col("is_missing") & ~is_unparseable).alias(
                "parsed_count"
            ),
            most_frequent["bad_text"].alias("top_bad_text"),
        )
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, lengths and approximate cardinality of Bronze columns, one pass per table."""
    shop = open_shop(spark, folder)

    def profile_column(source: Source, name: str) -> Column:
        text = F.col(name)
        # Hash values first because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(text.isNotNull(), F.xxhash64(text)), SKETCH_BITS
        )
        return F.struct(
            F.lit(source.raw_table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(text.isNull()).alias("null_count"),
            F.min(F.length(text)).alias("min_length"),
            F.max(F.length(text)).alias("max_length"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return union_all(
        shop.raw(source)
        .agg(
            F.array(*(profile_column(source, name) for name in source.columns)).alias(
                "columns"
            )
        )
        .select(F.inline("columns"))
        for source in SOURCES
    )


def approx_measure_quantiles(
    spark: SparkSession, folder: str, percentiles: tuple[int, ...] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles for every product measure and monetary column."""
    shop = open_shop(spark, folder)

    def estimate_percentiles(source: Source) -> DataFrame:
        parsed_df = silver.parse_columns(shop.raw(source), source)
        amount_cols = [name for name, dtype in parsed_df.dtypes if dtype == AMOUNT_TYPE]
        return approximate_percentiles(parsed_df, amount_cols, percentiles)

    return union_all(
        run_concurrently(spark, estimate_percentiles, (PRODUCTS, ITEMS, PAYMENTS))
    )


def item_price_outliers(
    spark: SparkSession, folder: str, min_price_count: int = 5
) -> DataFrame:
    """Find item prices that are non-positive or over 5x off their product's exact median."""
    items = open_shop(spark, folder).clean_items.dropna(subset=["product_id", "price"])
    medians = exact_percentiles(items, ["product_id"], "price", {"median_price": 50})
    price = F.col("price")
    median = F.col("median_price")
    has_baseline = (median > 0) & (F.col("value_count") >= min_price_count)
    finding = (
        F.when(price <= 0, "not_positive")
        .when(has_baseline & is_below_percent(median, 20, price), "too_high")
        .when(has_baseline & is_below_percent(price, 20, median), "too_low")
    )
    return (
        lookup(items, medians, "product_id", "inner")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            price,
            median,
            finding.alias("finding"),
        )
        .filter(F.col("finding").isNotNull())
    )
