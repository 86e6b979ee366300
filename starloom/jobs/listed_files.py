"""Load an explicit list of CSV files, each into a string-typed table named after the file.

Files with the same header are written and counted together, so the number of Spark jobs and the
size of their plans scale with the number of distinct headers, not the number of files.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.audits.files import audit_csv_folder
from starloom.jobs.bronze import IngestBatch, disambiguate_column_names
from starloom.operators.frames import create_local_df, union_all
from starloom.plans.shop import RawExportShop
from starloom.schemas import INGESTED_AT, SOURCE_FILE
from starloom.sources.csv_files import field_at, has_extra_fields, scan_csv
from starloom.sources.landing import list_landed_files, unpack_files
from starloom.sources.scratch import scratch_scope
from starloom.sources.tables import RowCountMismatchError, Table, quoted
from starloom.sources.warehouse import Warehouse

_HEADER_SCHEMA = (
    f"{SOURCE_FILE} string, table_name string, place int, column_name string"
)
_COUNT_COLUMNS = ("row_count", "null_count", "total_chars")
# Partitions a multi-file write by file. `disambiguate_column_names` prevents header collisions with it.
_FILE_ID_COLUMN = "write_id"


@scratch_scope()
def load_listed_files(
    warehouse: Warehouse,
    csv_folder: str,
    file_names: Iterable[str],
    namespace: str | None = None,
) -> list[Table]:
    """Overwrite the table `namespace.<name>` from each file `<name>.csv`, in Bronze by default.

    Each table has its file's columns in order, then lineage columns, and gets the same row count
    check as in `load_bronze`. Records with extra fields are quarantined in `surplus_<namespace>`. If
    a listed file is missing, nothing is loaded. The tables are returned sorted by file name.
    """
    spark, namespace = warehouse.spark, namespace or warehouse.namespaces.bronze
    landed_files = list_landed_files(spark, csv_folder)
    requested_files = sorted(set(file_names))
    if missing_files := [name for name in requested_files if name not in landed_files]:
        raise FileNotFoundError(f"{csv_folder} lacks {', '.join(missing_files)}")
    tables = {
        name: warehouse.table(namespace, name.removesuffix(".csv"))
        for name in requested_files
    }
    if len({table.name for table in tables.values()}) < len(tables):
        raise ValueError("two listed files would be loaded into the same table")
    batch = IngestBatch(
        scan_csv(spark, {name: landed_files[name] for name in requested_files})
    )
    staging_folder = warehouse.files.new_folder(
        f"{warehouse.location}/_loading-{uuid4().hex}"
    )
    try:
        _write_by_header(warehouse, batch, tables, staging_folder.path)
    finally:
        staging_folder.remove()
    quarantine = warehouse.quarantine(f"surplus_{namespace}")
    quarantine.ensure(batch.surplus().schema)
    retained_df = quarantine.read().filter(~F.col(SOURCE_FILE).isin(requested_files))
    quarantine.replace(retained_df.union(batch.surplus()))
    return list(tables.values())


def _group_files_by_header(headers: Mapping[str, list[str]]) -> list[list[str]]:
    """Group the names of files that have the same header."""
    groups = defaultdict(list)
    for file, header in headers.items():
        groups[tuple(header)].append(file)
    return list(groups.values())


def _write_by_header(
    warehouse: Warehouse,
    batch: IngestBatch,
    tables: Mapping[str, Table],
    staging_path: str,
) -> None:
    """Write a folder per file under `staging_path`, check its row count, and commit it to its table."""
    spark = warehouse.spark
    groups = _group_files_by_header(batch.headers)
    file_ids = [
        (file, header_no, file_id)
        for header_no, files in enumerate(groups)
        for file_id, file in enumerate(files)
    ]
    file_ids_df = create_local_df(
        spark, file_ids, f"file_name string, header_no int, {_FILE_ID_COLUMN} int"
    )
    valid_df = (
        batch.records("")
        .filter(~has_extra_fields())
        .join(F.broadcast(file_ids_df), "file_name")
    )
    parsed_df = valid_df.select("header_no", "file_name", _FILE_ID_COLUMN, "fields")
    parsed_df.write.partitionBy("header_no").parquet(f"{staging_path}/parsed")
    parsed_schema = parsed_df.drop("header_no").schema

    def load_header_group(header_no: int) -> None:
        files = groups[header_no]
        header = batch.headers[groups[header_no][0]]
        source_path = f"{staging_path}/parsed/header_no={header_no}"
        target_path = f"{staging_path}/{header_no}"
        warehouse.files.make_folder(source_path)
        data_cols = (
            field_at(i).alias(name)
            for i, name in enumerate(disambiguate_column_names(header))
        )
        loaded_at = F.lit(batch.loaded_at).alias(INGESTED_AT)
        records_df = spark.read.schema(parsed_schema).parquet(source_path)
        output_df = records_df.select(
            *data_cols,
            loaded_at,
            F.col("file_name").alias(SOURCE_FILE),
            _FILE_ID_COLUMN,
        )
        output_df.write.partitionBy(_FILE_ID_COLUMN).parquet(target_path)
        staged_df = spark.read.schema(output_df.schema).parquet(target_path)
        row_counts = dict(staged_df.groupBy(_FILE_ID_COLUMN).count().collect())
        table_schema = output_df.schema[:-1]
        for file_id, file in enumerate(files):
            if row_counts.get(file_id, 0) != batch.fitting(file):
                raise RowCountMismatchError(
                    tables[file].name, batch.fitting(file), row_counts.get(file_id, 0)
                )
            warehouse.files.make_folder(
                partition_path := f"{target_path}/{_FILE_ID_COLUMN}={file_id}"
            )
            tables[file].adopt(partition_path, table_schema, {"header": header})

    batch.store(load_header_group, range(len(groups)))


def _profile_columns(spark: SparkSession, tables: Mapping[str, Table]) -> DataFrame:
    """Return the position and the row, null and code point counts of each file's header columns."""
    manifests = {file: table.manifest() for file, table in tables.items()}
    headers = {file: manifest.marks["header"] for file, manifest in manifests.items()}

    def compute_column_stats(files: list[str]) -> DataFrame:
        paths = [
            f"{tables[f].data_path}/{folder}"
            for f in files
            for folder in manifests[f].folders
        ]
        stats_exprs = (
            F.struct(
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(column)).alias("null_count"),
                F.sum(F.length(column)).alias("total_chars"),
            )
            for column in map(quoted, disambiguate_column_names(headers[files[0]]))
        )
        df = spark.read.parquet(*paths)
        file_stats_df = df.groupBy(SOURCE_FILE).agg(F.array(*stats_exprs).alias("all"))
        column_stats_df = file_stats_df.select(
            SOURCE_FILE, F.posexplode("all").alias("place", "counts")
        )
        return column_stats_df.select(SOURCE_FILE, "place", "counts.*")

    column_rows = [
        (f, tables[f].name, i, name)
        for f in tables
        for i, name in enumerate(headers[f])
    ]
    profile_df = create_local_df(spark, column_rows, _HEADER_SCHEMA)
    if non_empty_groups := _group_files_by_header(
        {file: headers[file] for file in tables if manifests[file].folders}
    ):
        profile_df = profile_df.join(
            union_all(map(compute_column_stats, non_empty_groups)),
            [SOURCE_FILE, "place"],
            "left",
        )
    else:
        profile_df = profile_df.withColumns(
            dict.fromkeys(_COUNT_COLUMNS, F.lit(0).cast("bigint"))
        )
    position = (F.col("place") + 1).alias("column_position")
    return profile_df.select(
        "table_name", position, "column_name", *_COUNT_COLUMNS
    ).fillna(0)


def bronze_manifest_load(
    spark: SparkSession, folder: str, namespace: str = "bronze_listed"
) -> DataFrame:
    """Load each archived file with no missing columns into its own table, and profile the columns."""
    landing_folder = unpack_files(RawExportShop(spark, folder).landing_lines)
    audit_df = audit_csv_folder(spark, landing_folder).select(
        "file_name", "missing_columns"
    )
    complete_files = sorted(
        name for name, missing_columns in audit_df.collect() if not missing_columns
    )
    tables = load_listed_files(
        Warehouse.temporary(spark), landing_folder, complete_files, namespace
    )
    return _profile_columns(spark, dict(zip(complete_files, tables, strict=True)))
