"""Register tables in the Spark SQL catalog."""

import re
from collections import defaultdict

from pyspark.sql.types import StructType

from starloom.sources.tables import (
    AppendableTable,
    Table,
    build_empty_query,
    null_as,
    quoted,
)


def update_catalog_view(table: Table) -> None:
    """Point the table's catalog entry at its latest version in a single catalog operation.

    Catalog identifiers allow only letters, digits and underscores, so other names are skipped.
    """
    if not re.fullmatch(r"\w+\.\w+", table.name, re.ASCII):
        return
    spark = table.spark
    namespace, name = map(quoted, table.name.split(".", 1))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    catalog_rows = spark.sql(f"SHOW TABLES IN {namespace}").collect()
    existing_names = {
        row.tableName.lower() for row in catalog_rows if not row.isTemporary
    }
    exists = name.strip("`").lower() in existing_names
    name = f"{namespace}.{name}"
    if not isinstance(table, AppendableTable):
        spark.sql(
            f"{'ALTER' if exists else 'CREATE'} VIEW {name} AS {_build_view_query(table)}"
        )
        return
    location = "'" + table.folder.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
    else:
        schema_ddl = table.read().schema.toDDL()
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet LOCATION {location}"
        )


def _build_view_query(table: Table) -> str:
    """Build a query over the table's active files that preserves date partition pruning."""
    manifest = table.manifest()
    schema = StructType.fromJson(manifest.schema)
    if not manifest.folders:
        return build_empty_query(schema)
    partitions = defaultdict(set)
    files = defaultdict(set)
    for write_dir, *path_parts in (entry.split("/") for entry in manifest.folders):
        value = "/".join(path_parts).partition("=")[2]
        (files if len(path_parts) == 2 else partitions)[write_dir].add(f"'{value}'")

    def build_select(write_dir: str) -> str:
        path = f"{table.data_path}/{write_dir}"
        # The schema can evolve, so a write contains only the columns that existed at the time.
        sample_entry = next(
            entry for entry in manifest.folders if entry.startswith(write_dir)
        )
        reader = table.spark.read.option("basePath", path)
        stored_columns = reader.parquet(f"{table.data_path}/{sample_entry}").columns
        columns = (
            quoted(c.name) if c.name in stored_columns else null_as(c) for c in schema
        )
        query = f"SELECT {', '.join(columns)} FROM parquet.{quoted(path)}"
        if manifest.layout is None:
            return query
        column = manifest.layout.folder_column
        active = {
            column: partitions[write_dir],
            f"{column} || '/' || _metadata.file_name": files[write_dir],
        }
        predicates = (
            f"{expr} IN ({', '.join(sorted(active[expr]))})"
            for expr in active
            if active[expr]
        )
        return f"{query} WHERE {' OR '.join(predicates)}"

    return " UNION ALL ".join(map(build_select, sorted({*partitions, *files})))
