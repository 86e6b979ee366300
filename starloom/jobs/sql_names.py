"""Profile tables by catalog name to show what SQL clients see as jobs publish."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.customers import merge_staged_changes, stage_changes
from starloom.jobs.refresh import refresh_from_bronze
from starloom.operators.frames import null_cells, union_all
from starloom.plans.shop import RawExportShop
from starloom.schemas import NIGHTLY_SOURCES, PRODUCTS, SOURCES
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Namespaces, Warehouse


def profile_registered_tables(spark: SparkSession, namespaces: Namespaces) -> DataFrame:
    """Count rows and nulls in each Silver and Gold table, querying it only by its `sql_name`."""
    names = [f"{namespaces.silver}.{source.clean_table}" for source in SOURCES]
    names += [
        f"{namespaces.gold}.{n}"
        for n in ("dim_customers", "dim_products", "fact_sales")
    ]

    def profile_table(name: str) -> DataFrame:
        df = spark.sql(f"SELECT * FROM {name}")
        counts = F.count("*").alias("row_count"), null_cells(df)
        return df.agg(F.lit(name).alias("sql_name"), *counts)

    return union_all(map(profile_table, names))


def published_sql_names(
    spark: SparkSession,
    folder: str,
    initial_cutoff: date = date(2023, 7, 1),
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Profile the registered tables after an initial build, a refresh and a merge.

    Existing table names in `namespaces` are replaced, so use other namespaces in a live catalog.
    """
    warehouse = Warehouse(spark, Warehouse.temporary(spark).location, namespaces)
    warehouse.register_in_catalog()
    shop, profiles = RawExportShop(spark, folder), []

    def capture_profile(phase: str) -> None:
        profile = materialize(profile_registered_tables(spark, namespaces))
        profiles.append(profile.select(F.lit(phase).alias("phase"), "*"))

    refresh_from_bronze(
        warehouse, shop.loaded_before(initial_cutoff, *NIGHTLY_SOURCES).raw
    )
    capture_profile("built")
    refresh_from_bronze(
        warehouse, lambda s: shop.next_catalogue if s is PRODUCTS else shop.raw(s)
    )
    capture_profile("refreshed")
    stage_changes(warehouse, shop.customer_changes)
    merge_staged_changes(warehouse)
    capture_profile("merged")
    return union_all(profiles)
