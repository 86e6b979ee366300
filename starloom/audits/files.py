"""Validate landed CSV files before loading and reconcile them with Bronze afterwards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.bronze import filter_source_files, matches_source, load_bronze
from starloom.operators.frames import union_all
from starloom.plans.shop import RawExportShop
from starloom.schemas import SOURCE_FILE, SOURCES
from starloom.sources.csv_files import has_extra_fields, has_missing_fields, scan_csv
from starloom.sources.landing import (
    file_names,
    is_hidden,
    list_landed_files,
    unpack_files,
)
from starloom.sources.warehouse import Warehouse


def audit_csv_folder(
    spark: SparkSession, csv_folder: str, file_prefix: str = ""
) -> DataFrame:
    """Report each file's malformed record counts, header drift and whether Bronze loads it.

    Files that Spark treats as hidden, such as `_SUCCESS`, are included with null counts.
    """
    landed_files = list_landed_files(spark, csv_folder)
    scan = scan_csv(
        spark,
        {name: path for name, path in landed_files.items() if not is_hidden(path)},
    )
    counts = scan.records.groupBy("file_name").agg(
        F.count_if(has_missing_fields()).alias("short_records"),
        F.count_if(has_extra_fields()).alias("surplus_records"),
    )
    header = F.col("header")
    expected = F.coalesce(
        *(F.when(matches_source(s, file_prefix), F.lit(s.columns)) for s in SOURCES)
    )

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    return (
        file_names(spark, landed_files)
        .join(
            scan.summaries.join(counts, "file_name", "left").fillna(0),
            "file_name",
            "left",
        )
        .select(
            "file_name",
            expected.isNotNull().alias("listed"),
            "record_count",
            *counts.columns[1:],
            format_difference(expected, header).alias("missing_columns"),
            format_difference(header, expected).alias("extra_columns"),
        )
    )


def reconcile_files(
    warehouse: Warehouse, csv_folder: str, file_prefix: str = ""
) -> DataFrame:
    """Compare source, stored and quarantined counts for each file in the folder or Bronze lineage.

    A file is `balanced` if its stored and quarantined rows add up to its record count. Unlike the
    load-time row count check, this detects files skipped, loaded twice or modified after loading.
    """
    source_files = filter_source_files(
        list_landed_files(warehouse.spark, csv_folder), SOURCES, file_prefix
    )
    scan = scan_csv(warehouse.spark, source_files)
    tables = {
        "stored_rows": [warehouse.bronze(source.raw_table) for source in SOURCES],
        "quarantined_rows": [
            warehouse.quarantine(source.surplus_table) for source in SOURCES
        ],
    }
    tagged_dfs = [
        scan.summaries.select("file_name", F.lit("header")),
        scan.records.select("file_name", F.lit("record_count")),
        *(
            table.read().select(SOURCE_FILE, F.lit(metric))
            for metric in tables
            for table in tables[metric]
            if table.exists()
        ),
    ]
    counts = (
        F.count_if(F.col("place") == name).alias(name)
        for name in ["record_count", *tables]
    )
    ingested_count = F.col("stored_rows") + F.col("quarantined_rows")
    return (
        union_all(df.toDF("file_name", "place") for df in tagged_dfs)
        .groupBy("file_name")
        .agg(*counts)
        .withColumn("balanced", F.col("record_count") == ingested_count)
    )


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each archived CSV file for header drift and malformed records before it is loaded."""
    return audit_csv_folder(
        spark, unpack_files(RawExportShop(spark, folder).landing_lines)
    )


def bronze_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived CSV files into Bronze, then reconcile record counts per file."""
    warehouse = Warehouse.temporary(spark)
    landing_folder = unpack_files(RawExportShop(spark, folder).landing_lines)
    load_bronze(warehouse, landing_folder, allow_missing=True)
    return reconcile_files(warehouse, landing_folder)
