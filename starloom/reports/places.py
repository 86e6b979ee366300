"""Customer location and migration reports, plus city name standardisation and imputation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.validity import has_valid_range, fields_differ
from starloom.operators.calendar import Stock, forward_fill, stock_levels
from starloom.operators.skew import lookup
from starloom.plans.addresses import (
    get_most_frequent_city_by_zip,
    build_city_spelling_lookup,
)
from starloom.plans.shop import open_shop
from starloom.schemas import CITY, PERSON, STATE, ZIP
from starloom.sources.scratch import materialize


def _filter_nonempty_versions(versions: DataFrame) -> DataFrame:
    """Keep versions that have a unique customer ID and are valid for at least one day.

    This leaves at most one version per customer and day.
    """
    return versions.filter(F.col(PERSON).isNotNull() & has_valid_range())


def monthly_residents_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and new customers by state of residence at the end of each month."""
    versions = materialize(
        open_shop(spark, folder).customer_versions.select(
            PERSON, STATE, "valid_from", "valid_to"
        )
    )
    max_valid_from = F.lit(versions.agg(F.max("valid_from")).first()[0]).cast("date")
    start = F.trunc("valid_from", "month")
    end = F.trunc("valid_to", "month")
    first_month = F.min(start).over(Window.partitionBy(PERSON))
    stays = _filter_nonempty_versions(versions).withColumn("first_month", first_month)
    measures = {
        "customers": Stock(start, end, F.lit(1)),
        "new_customers": Stock(
            start, F.least(end, F.add_months("first_month", 1)), F.lit(1)
        ),
    }
    running_totals = stock_levels(stays, [STATE], measures).filter(
        F.col("since") <= max_valid_from
    )
    return (
        forward_fill(
            running_totals, [STATE], "since", "month", "MONTH", until=max_valid_from
        )
        .filter(F.col("customers") > 0)
        .select(F.last_day("month").alias("month_end"), STATE, *measures)
    )


def customer_migration_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count city or state changes by origin and destination state, with the mean prior stay."""
    location = F.struct(CITY, STATE)
    next_location = F.lead(location).over(
        Window.partitionBy(PERSON).orderBy("valid_from")
    )
    return (
        _filter_nonempty_versions(open_shop(spark, folder).customer_versions)
        .withColumn("there", next_location)
        .filter(fields_differ(location, F.col("there"), [CITY, STATE]))
        .groupBy(
            F.col(STATE).alias("from_state"), F.col("there")[STATE].alias("to_state")
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(PERSON).alias("movers"),
            F.avg(F.datediff("valid_to", "valid_from")).alias("mean_stay_days"),
        )
    )


def customer_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's stays (consecutive orders from one city), numbered chronologically.

    The purchase count and date range of each stay show the data behind the customer dimension.
    Returning to a previous city starts a new stay.
    """
    return open_shop(spark, folder).purchases.stays().filter(F.col(PERSON).isNotNull())


def city_name_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Map each spelling of a city to its most frequent spelling within the same state."""
    return build_city_spelling_lookup(open_shop(spark, folder).clean_customers)


def missing_city_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """For each customer record with a null city, impute the most frequent city in its zip prefix."""
    customers = open_shop(spark, folder).clean_customers
    return (
        lookup(
            customers.filter(F.col(CITY).isNull()),
            get_most_frequent_city_by_zip(customers),
            ZIP,
        )
        .select(
            "customer_id", PERSON, ZIP, "imputed_city", "supporting_rows", "confidence"
        )
        .fillna({"supporting_rows": 0})
    )
