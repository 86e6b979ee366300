"""Check the stored fact table's integrity constraints, which Parquet does not enforce."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.validity import is_valid_on
from starloom.jobs.sales import get_or_build_warehouse
from starloom.operators.frames import union_all
from starloom.operators.skew import anti_join, lookup
from starloom.plans.shop import open_shop
from starloom.schemas import SALE_DATE


def _count_violations(group_counts: DataFrame, **violations: Column) -> DataFrame:
    """Count violations of each named rule, given grouped fact rows with a `count` column."""
    totals = (
        F.coalesce(F.sum(F.when(is_violated, F.col("count"))), F.lit(0)).alias(rule)
        for rule, is_violated in violations.items()
    )
    return group_counts.agg(*totals).unpivot(
        [], list(violations), "rule", "violating_rows"
    )


def count_rule_violations(
    fact: DataFrame, dim_customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the fact rows that violate each rule, pre-aggregating by key before any join."""
    fact_id = F.col("fact_id")
    has_version = F.col("is_current").isNotNull()
    id_violations = _count_violations(
        fact.groupBy(fact_id).count(),
        fact_id_present=fact_id.isNull(),
        fact_id_unique=fact_id.isNotNull() & (F.col("count") > 1),
    )
    version_violations = _count_violations(
        fact.groupBy("customer_key", SALE_DATE)
        .count()
        .join(dim_customers, "customer_key", "left"),
        customer_key_known=~has_version,
        version_covers_purchase=has_version
        & ~is_valid_on(F.col(SALE_DATE)).eqNullSafe(True),
    )
    orphans = anti_join(fact.groupBy("product_id").count(), products, "product_id")
    return union_all(
        [
            id_violations,
            version_violations,
            _count_violations(orphans, product_listed=F.lit(True)),
            _count_total_mismatches(fact),
        ]
    )


def _count_total_mismatches(fact: DataFrame) -> DataFrame:
    stated = F.array("order_products_total_sale", "order_freight_value").alias("stated")
    actual = F.array(F.sum("product_unit_price"), F.sum("freight_value")).alias(
        "actual"
    )
    order_totals = lookup(
        fact.groupBy("order_id", stated).count(),
        fact.groupBy("order_id").agg(actual),
        "order_id",
    )
    return _count_violations(
        order_totals, order_totals_add_up=F.col("stated") != F.col("actual")
    )


def star_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored fact rows that violate grain, foreign key, validity or order total rules."""
    warehouse = get_or_build_warehouse(spark, folder)
    fact = warehouse.gold("fact_sales").read()
    dim_customers = warehouse.gold("dim_customers").read()
    return count_rule_violations(
        fact, dim_customers, open_shop(spark, folder).catalogue
    )
