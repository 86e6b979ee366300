"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place loses the old rows if the job fails, and cannot be done by a
job that reads them. So every write goes to a new folder, and is then published by adding one small
manifest that lists the folders to read (or, for a partly rewritten folder, the remaining files):

    fact_sales/
        data/write_id=9f2c.../order_purchase_date=2023-11-24/part-00000.parquet
        versions/00000002.json

A manifest also stores watermarks (`marks`), such as the latest load time or stream batch ID. They
are committed atomically with the rows they describe, so jobs can restart without losing or
duplicating data. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.operators.bitmaps import Bitmap, KeySet
from starloom.sources.filesystem import FileSystem, OwnFolder
from starloom.sources.layout import PartitionLayout, Partition
from starloom.sources.scratch import materialize, scratch_scope

Watermarks = Mapping[str, Any]
# A row count, or a callable evaluated after staging so counting and writing can run concurrently.
ExpectedRows = int | Callable[[], int] | None
# Row position columns: the file path and the row index within that file.
_FILE, _ROW = PLACE = ("_stored_in", "_stored_at")


class RowCountMismatchError(RuntimeError):
    """Raised when the staged row count differs from the expected count."""

    def __init__(self, table: str, expected_rows: int, staged_rows: int):
        super().__init__(
            f"{table}: expected {expected_rows} rows but staged {staged_rows}"
        )
        self.table = table
        self.expected_rows = expected_rows
        self.staged_rows = staged_rows


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table snapshot. Version 0 means the table does not exist yet."""

    version: int = 0
    layout: PartitionLayout | None = None
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned table under `path`. `read` returns a snapshot unaffected by later writes.

    `layout` applies when the table is created or replaced; other writes use the stored layout.
    `on_publish` is called after each new version, and `own_writes` tracks the folders created by
    this run.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        layout: PartitionLayout | None = None,
        on_publish: Callable[["Table"], None] = lambda table: None,
        own_writes: dict[str, OwnFolder] | None = None,
    ):
        self._on_publish = on_publish
        self._own_writes = {} if own_writes is None else own_writes
        self.spark = spark
        self.name = name
        self.path = path
        self.layout = layout
        self.data_path = f"{path}/data"
        self._versions_path = f"{path}/versions"
        self._files = FileSystem(spark, path)

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest for `version`, defaulting to the latest."""
        if version is None:
            names = self._files.names(self._versions_path)
            version = int(names[-1].removesuffix(".json")) if names else 0
        if version == 0:
            return Manifest(layout=self.layout)
        payload = json.loads(self._files.read_text(self._manifest_path(version)))
        return Manifest(
            **payload
            | {"layout": payload["layout"] and PartitionLayout(**payload["layout"])}
        )

    def exists(self) -> bool:
        return bool(self._files.names(self._versions_path))

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a watermark value from the latest version."""
        return self.manifest().marks.get(name, default)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at `version`, defaulting to the latest."""
        manifest = self._existing(version)
        return self._scan(manifest.schema, manifest.folders)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the table partitions that the dates or keys in `df` map to."""
        return self.manifest().layout.partitions_of(df)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        manifest = self._existing()
        return self._scan(
            manifest.schema, manifest.layout.folders_of(partitions, manifest.folders)
        )

    def ensure(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(Manifest(1, self.layout, schema.jsonValue()))

    def replace(
        self,
        df: DataFrame,
        watermarks: Watermarks | None = None,
        expected_rows: ExpectedRows = None,
        stands_for: str | None = None,
        once_accepted: Callable[[], None] = lambda: None,
    ) -> None:
        """Overwrite the table with `df`, discarding previous watermarks.

        If `expected_rows` is set, the staged rows are counted before publishing. A mismatch raises
        `RowCountMismatchError` and leaves the table unchanged. Each row counts once, unless
        `stands_for` names a weight column. `once_accepted` is called just before publishing.
        """
        validator = self._gate(df, expected_rows, stands_for, once_accepted)
        self._add(
            df, watermarks, Manifest(self.manifest().version, self.layout), validator
        )

    def adopt(
        self, folder: str, schema: StructType, watermarks: Watermarks | None = None
    ) -> None:
        """Overwrite the table by moving in the Parquet files staged in `folder`.

        The folder must be on the table's file system. Partitioned tables rewrite the files instead.
        """
        if self.layout:
            self.replace(self.spark.read.schema(schema).parquet(folder), watermarks)
            return
        new_folders = [f"write_id={uuid4()}"] if self._files.names(folder) else []
        for write_folder in new_folders:
            target = self._files.new_folder(f"{self.data_path}/{write_folder}")
            self._own_writes[target.path] = target
            for name in self._files.names(folder):
                self._files.move(f"{folder}/{name}", f"{target.path}/{name}")
        version = self.manifest().version + 1
        self._publish(
            Manifest(
                version, None, schema.jsonValue(), new_folders, dict(watermarks or {})
            )
        )

    def append(
        self,
        df: DataFrame,
        watermarks: Watermarks | None = None,
        expected_rows: ExpectedRows = None,
        *,
        add_columns: bool = False,
        once_accepted: Callable[[], None] = lambda: None,
    ) -> None:
        """Append `df` by column name, creating the table with its schema if needed.

        Unless `add_columns` is set, `df` must have exactly the table's columns and types. The
        appended rows go through the same row count validation as in `replace`.
        """
        base = self.manifest()
        validator = self._gate(df, expected_rows, None, once_accepted)
        self._add(self._conform(df, base, add_columns), watermarks, base, validator)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        watermarks: Watermarks | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, leaving the others untouched.

        A listed partition with no rows in `df` is emptied. Rows outside them raise `ValueError`.
        """
        base = self.manifest()
        retained_paths = sorted(
            set(base.folders) - set(base.layout.folders_of(partitions, base.folders))
        )

        def validate_partitions(staged_folders: list[str]) -> None:
            if staged_folders != base.layout.folders_of(partitions, staged_folders):
                raise ValueError(
                    f"{self.name}: some rows lie outside the partitions to replace"
                )

        self._add(
            self._conform(df, base),
            watermarks,
            replace(base, folders=retained_paths),
            validate_partitions,
        )

    @scratch_scope()
    def exchange_rows(
        self,
        key: str,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        partitions: Collection[Partition],
        watermarks: Watermarks | None = None,
    ) -> None:
        """Delete rows in `partitions` that match `deletes_df` on `key`, and insert `inserts_df`.

        Only files containing a deleted row are rewritten. Other files are scanned for `key` only.
        """
        base = self._existing()
        retained_df, rewritten_files = self._scan(base.schema, []), set()
        if candidate_paths := base.layout.folders_of(partitions, base.folders):
            existing_df = with_row_positions(self._scan(base.schema, candidate_paths))
            deleted_positions_df = materialize(
                KeySet(deletes_df, key).rows_in(existing_df).select(*PLACE)
            )
            files = (
                deleted_positions_df.select(F.substring_index(_FILE, "/", -3))
                .distinct()
                .collect()
            )
            if rewritten_files := {file for (file,) in files}:
                retained_df = exclude_row_positions(
                    self._scan(base.schema, rewritten_files), deleted_positions_df
                )

        retained_paths = set(base.folders)
        for folder in retained_paths & {
            file.rpartition("/")[0] for file in rewritten_files
        }:
            names = self._files.names(f"{self.data_path}/{folder}")
            retained_paths ^= {folder, *(f"{folder}/{name}" for name in names)}
        merged_df = self._conform(retained_df.unionByName(inserts_df), base)
        self._add(
            merged_df,
            watermarks,
            replace(base, folders=sorted(retained_paths - rewritten_files)),
        )

    def compact(self) -> None:
        """Compact a table fragmented by appends into a single write, preserving its watermarks."""
        manifest = self._existing()
        self.replace(self.read(manifest.version), manifest.marks)

    def superseded_paths(self) -> list[str]:
        """List write folders the latest version no longer references, for retention cleanup."""
        active_folders = {
            folder.partition("/")[0] for folder in self.manifest().folders
        }
        names = self._files.names(self.data_path)
        return [
            f"{self.data_path}/{name}" for name in names if name not in active_folders
        ]

    def purge(self) -> list[str]:
        """Delete this run's superseded write folders and return those left by earlier runs."""
        for path in self._own_writes.keys() & self.superseded_paths():
            self._own_writes.pop(path).remove()
        return self.superseded_paths()

    def _gate(
        self,
        df: DataFrame,
        expected_rows: ExpectedRows,
        stands_for: str | None,
        once_accepted: Callable[[], None],
    ) -> Callable[[list[str]], None]:
        def validate_row_count(staged_folders: list[str]) -> None:
            if expected_rows is not None:
                staged_df = self._scan(df.schema.jsonValue(), staged_folders)
                staged_count = (
                    staged_df.agg(F.sum(stands_for or F.lit(1))).first()[0] or 0
                )
                expected_count = (
                    expected_rows() if callable(expected_rows) else expected_rows
                )
                if staged_count != expected_count:
                    raise RowCountMismatchError(self.name, expected_count, staged_count)
            once_accepted()

        return validate_row_count

    def _existing(self, version: int | None = None) -> Manifest:
        manifest = self.manifest(version)
        if manifest.version == 0:
            raise FileNotFoundError(f"table {self.name} has not been published")
        return manifest

    def _conform(
        self, df: DataFrame, base: Manifest, add_columns: bool = False
    ) -> DataFrame:
        if base.version == 0:
            return df
        table_dtypes = {
            c.name: c.dataType.simpleString() for c in StructType.fromJson(base.schema)
        }
        if table_dtypes == dict(df.dtypes):
            return df.select(*map(quoted, table_dtypes))
        if not add_columns or any(
            table_dtypes.get(name, dtype) != dtype for name, dtype in df.dtypes
        ):
            raise TypeError(
                f"{self.name} holds {table_dtypes} but was given {dict(df.dtypes)}"
            )
        return self._scan(base.schema, []).unionByName(df, allowMissingColumns=True)

    def _scan(self, schema_json: dict, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        if not folders:
            return self.spark.sql(build_empty_query(schema))
        paths = [f"{self.data_path}/{folder}" for folder in folders]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.data_path)
            .parquet(*paths)
        )
        return df.select(*map(quoted, schema.names))

    def _add(
        self,
        df: DataFrame,
        watermarks: Watermarks | None,
        base: Manifest,
        validator: Callable[[list[str]], None] = lambda staged_folders: None,
    ) -> None:
        """Stage `df`, validate the staged folders, and publish them on top of `base`."""
        write_folder = f"write_id={uuid4()}"
        staging = self._files.new_folder(f"{self.data_path}/{write_folder}")
        try:
            staged_folders = self._stage(df, write_folder, base.layout)
            validator(staged_folders)
        except Exception:
            staging.remove()
            raise
        self._own_writes[staging.path] = staging
        self._publish(
            Manifest(
                version=base.version + 1,
                layout=base.layout,
                schema=df.schema.jsonValue(),
                folders=base.folders + staged_folders,
                marks={**base.marks, **(watermarks or {})},
            )
        )

    def _stage(
        self, df: DataFrame, write_folder: str, layout: PartitionLayout | None
    ) -> list[str]:
        path = f"{self.data_path}/{write_folder}"
        if layout is None:
            df.write.mode("append").parquet(path)
            return [write_folder]
        layout.arrange(df).write.partitionBy(layout.folder_column).mode(
            "append"
        ).parquet(path)
        return [f"{write_folder}/{name}" for name in self._files.names(path)]

    def _publish(self, manifest: Manifest) -> None:
        temp_path = f"{self._versions_path}/_draft-{uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(asdict(manifest)))
        self._files.move(temp_path, self._manifest_path(manifest.version))
        self._on_publish(self)

    def _manifest_path(self, version: int) -> str:
        return f"{self._versions_path}/{version:08d}.json"


class AppendableTable(Table):
    """A single-folder table that external writers, such as an SQL `INSERT`, can append to."""

    @property
    def folder(self) -> str:
        """The path of the data folder. It changes only when the table is replaced."""
        return f"{self.data_path}/{self._existing().folders[0]}"

    def ensure(self, schema: StructType) -> None:
        if not self.exists():
            self.replace(self.spark.sql(build_empty_query(schema)))
        elif len(self.manifest().folders) != 1:
            self.compact()

    def insert(self, df: DataFrame) -> None:
        """Append `df` by column name, letting Spark commit files directly to the data folder."""
        self._conform(df, self._existing()).write.mode("append").parquet(self.folder)
        self._on_publish(self)


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add the file path and row index (`PLACE`) to `df`, which must be a direct Parquet scan."""
    metadata = df.metadataColumn("_metadata")
    return df.withColumns({_FILE: metadata["file_path"], _ROW: metadata["row_index"]})


def exclude_row_positions(df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Filter the given row positions out of `df`, which must be a direct Parquet scan."""
    deletion_bitmap = Bitmap(positions_df, F.col(_ROW), within=[_FILE])
    return deletion_bitmap.split(with_row_positions(df), F.col(_ROW))[1].drop(*PLACE)


def quoted(name: str) -> str:
    """Quote a column name or path as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def null_as(column: StructField) -> str:
    """Return an SQL expression for a null with the name and type of `column`."""
    return f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"


def build_empty_query(schema: StructType) -> str:
    """Build an SQL query that returns an empty result with the given schema."""
    return f"SELECT {', '.join(map(null_as, schema))} LIMIT 0"
