"""Build and maintain `dim_products`, a Type 1 dimension: natural key, no history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.silver import publish_products
from starloom.operators.skew import semi_join, anti_join
from starloom.plans import silver
from starloom.plans.shop import RawExportShop
from starloom.schemas import CATEGORY, PRODUCTS, UNKNOWN
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.tables import Watermarks, Table
from starloom.sources.warehouse import Warehouse


def rebuild_products(warehouse: Warehouse, marks: Watermarks | None = None) -> Table:
    """Fully overwrite the dimension with the published `clean_products`."""
    table = warehouse.gold("dim_products")
    table.replace(
        warehouse.silver("clean_products").read().select(PRODUCTS.columns), marks
    )
    return table


def load_catalogue(warehouse: Warehouse, raw_products: DataFrame) -> Table:
    """Validate and publish a full catalogue export to Silver, then rebuild the dimension."""
    publish_products(warehouse, lambda _: raw_products)
    return rebuild_products(warehouse)


def _with_placeholder_flag(df: DataFrame) -> DataFrame:
    """Default `is_placeholder` to false, since only placeholder writes store the column."""
    flag = F.col("is_placeholder") if "is_placeholder" in df.columns else F.lit(False)
    return df.withColumn("is_placeholder", flag.eqNullSafe(True))


def add_placeholders(warehouse: Warehouse, items: DataFrame) -> Table:
    """Append a placeholder row for each product in `items` that is missing from the dimension.

    This stops the fact-dimension join from dropping their sales. Placeholders have null measures
    and are flagged `is_placeholder`.
    """
    table = warehouse.gold("dim_products")
    sold_ids = items.select("product_id").dropna().distinct()
    placeholders = anti_join(sold_ids, table.read(), "product_id").withColumns(
        {CATEGORY: F.lit(UNKNOWN), "is_placeholder": F.lit(True)}
    )
    table.append(placeholders, add_columns=True)
    return table


@scratch_scope()
def resolve_placeholders(warehouse: Warehouse, raw_products: DataFrame) -> Table:
    """Overwrite the placeholders found in a catalogue export, leaving other rows unchanged."""
    table = warehouse.gold("dim_products")
    placeholders = _with_placeholder_flag(table.read()).filter("is_placeholder")
    matched = semi_join(raw_products, placeholders, "product_id")
    resolved = materialize(
        silver.parse_products(silver.get_latest_rows(matched, PRODUCTS))
    )
    partitions = table.partitions_of(resolved)
    unchanged = table.read_partitions(partitions).join(
        resolved, "product_id", "left_anti"
    )
    table.replace_partitions(
        unchanged.unionByName(resolved, allowMissingColumns=True), partitions
    )
    return table


def diff_catalogues(old_export: DataFrame, new_export: DataFrame) -> DataFrame:
    """Classify each product in either raw export as added, removed, changed or same.

    Rows are compared after parsing but before imputation, so formatting differences and shifted
    medians do not count as changes.
    """
    listings = (
        silver.parse_products(old_export)
        .withColumn("is_newer", F.lit(False))
        .union(silver.parse_products(new_export).withColumn("is_newer", F.lit(True)))
        .filter(F.col("product_id").isNotNull())
        .groupBy(*PRODUCTS.columns)
        .agg(
            F.bool_or(~F.col("is_newer")).alias("before"),
            F.bool_or("is_newer").alias("after"),
        )
    )
    change_type = (
        F.when(~F.bool_or("before"), "added")
        .when(~F.bool_or("after"), "removed")
        .when(F.bool_and(F.col("before") & F.col("after")), "same")
        .otherwise("changed")
    )
    return listings.groupBy("product_id").agg(change_type.alias("change_type"))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension from the published Silver catalogue."""
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    return load_catalogue(warehouse, shop.raw(PRODUCTS)).read()


def dim_products_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the dimension with the next export and report each product's change type."""
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    load_catalogue(warehouse, shop.raw(PRODUCTS))
    stored_summary = (
        load_catalogue(warehouse, shop.next_catalogue)
        .read()
        .groupBy("product_id")
        .agg(F.count("*").alias("stored_rows"), F.min(CATEGORY).alias(CATEGORY))
    )
    changes = diff_catalogues(shop.raw(PRODUCTS), shop.next_catalogue)
    return changes.join(stored_summary, "product_id", "left").fillna({"stored_rows": 0})


def late_product_members(spark: SparkSession, folder: str) -> DataFrame:
    """Report late-arriving products after adding placeholders and applying the next export."""
    warehouse = Warehouse.temporary(spark)
    shop = RawExportShop(spark, folder)
    initial_products = load_catalogue(warehouse, shop.raw(PRODUCTS)).read()
    product_sales = materialize(
        shop.clean_items.groupBy("product_id").agg(
            F.count("*").alias("item_rows"), F.sum("price").alias("goods_value")
        )
    )
    add_placeholders(warehouse, product_sales)
    members = _with_placeholder_flag(
        resolve_placeholders(warehouse, shop.next_catalogue).read()
    )
    is_resolved = (~F.col("is_placeholder")).alias("resolved")
    return (
        anti_join(product_sales, initial_products, "product_id")
        .join(members, "product_id")
        .select(*product_sales.columns, is_resolved, CATEGORY, "product_weight_g")
    )
