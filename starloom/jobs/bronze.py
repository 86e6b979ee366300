"""Bronze layer: ingest source CSV files into string-typed tables with lineage columns.

Each table records its loaded file names in the same commit as their rows. Once any job has loaded a
file, no other job will load it again until the table is replaced.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from functools import cached_property, partial
from operator import call
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import single_row_df, union_all
from starloom.plans.shop import RawExportShop
from starloom.schemas import CUSTOMERS, INGESTED_AT, SOURCE_FILE, SOURCES, Source
from starloom.session import Input, run_concurrently
from starloom.sources.csv_files import (
    CsvFiles,
    has_extra_fields,
    select_columns,
    scan_csv,
)
from starloom.sources.landing import Files, list_landed_files, unpack_files
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.tables import Watermarks, Table, quoted
from starloom.sources.warehouse import Warehouse

# Table metadata keys: the loaded file names, and an ID that changes when the table is replaced.
LOADED_FILES = "files"
LOAD_ID = "load_id"


def source_name(file_name: str, prefix: str = "") -> str:
    """Return the text between `prefix` and the last underscore, or "" if either is missing."""
    return (
        file_name[len(prefix) :].rpartition("_")[0]
        if file_name.startswith(prefix)
        else ""
    )


def filter_source_files(
    landed: Files, sources: Iterable[Source], prefix: str = ""
) -> Files:
    """Return the files that belong to one of `sources`, regardless of file name suffix."""
    source_names = {source.name for source in sources}
    return {
        name: path
        for name, path in landed.items()
        if source_name(name, prefix) in source_names
    }


def matches_source(source: Source, prefix: str = "") -> Column:
    """Check whether `file_name` has the source name between `prefix` and the last underscore."""
    file_name = F.col("file_name")
    source_prefix = f"{prefix}{source.name}_"
    return file_name.startswith(source_prefix) & (
        F.locate("_", file_name, len(source_prefix) + 1) == 0
    )


def disambiguate_column_names(names: Iterable[str]) -> list[str]:
    """Return unique column names, appending underscores to resolve case-insensitive collisions."""
    used_names = {INGESTED_AT, SOURCE_FILE, "write_id", ""}
    columns = []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(name)
    return columns


def build_column_mapping(source: Source, header_names: Iterable[str]) -> dict[str, str]:
    """Map the source's expected columns and any additional `header_names` to table column names."""
    names = list(dict.fromkeys([*source.columns, *header_names]))
    return dict(zip(names, disambiguate_column_names(names)))


def bronze_rows(
    records: DataFrame, names: dict[str, str], loaded_at: datetime
) -> DataFrame:
    """Return the records that have no extra fields, as string columns plus lineage columns."""
    return select_columns(records.filter(~has_extra_fields()), names).select(
        *map(quoted, names.values()), F.lit(loaded_at).alias(INGESTED_AT), SOURCE_FILE
    )


def get_extra_field_rows(records: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return the records with more fields than their header, which cannot be mapped to columns."""
    lineage_cols = F.lit(loaded_at).alias(INGESTED_AT), F.col("file_name").alias(
        SOURCE_FILE
    )
    return records.filter(has_extra_fields()).select("header", "fields", *lineage_cols)


class IngestBatch:
    """A batch of scanned files that are loaded together, with their expected row counts."""

    def __init__(self, csv_files: CsvFiles):
        self._scanned, self._lock = csv_files, Lock()
        self.loaded_at = datetime.now(UTC)
        summaries = csv_files.summaries.collect()
        self.headers = {row.file_name: row.header for row in summaries}
        self._record_counts = {row.file_name: row.record_count for row in summaries}

    def store(self, job: Callable[[Input], None], inputs: Iterable[Input]) -> None:
        """Run `job` on each input concurrently, while materializing records with extra fields."""
        jobs = [self.surplus, *(partial(job, job_input) for job_input in inputs)]
        run_concurrently(self._scanned.summaries.sparkSession, call, jobs)

    def surplus(self) -> DataFrame:
        """Return the result of `get_extra_field_rows` for all files in the batch."""
        with self._lock:
            return self._refused[0]

    def fitting(self, *files: str) -> int:
        """Count the records in the given files that have no extra fields."""
        with self._lock:
            return sum(
                self._record_counts[file] - self._refused[1].get(file, 0)
                for file in files
            )

    @cached_property
    def _refused(self) -> tuple[DataFrame, dict[str, int]]:
        rejected_df = materialize(
            get_extra_field_rows(self._scanned.records, self.loaded_at)
        )
        return rejected_df, dict(rejected_df.groupBy(SOURCE_FILE).count().collect())

    def records(self, group: str) -> DataFrame:
        """Return the records of a file group, or an empty DataFrame if the group has no files."""
        groups = self._scanned.groups
        return groups[group] if group in groups else self._scanned.records.limit(0)


def _write_source_tables(
    warehouse: Warehouse,
    source: Source,
    files: Files,
    batch: IngestBatch,
    overwrite_marks: Watermarks | None = None,
) -> None:
    """Append to a source's Bronze and quarantine tables, or replace both given `overwrite_marks`."""
    table = warehouse.bronze(source.raw_table)
    quarantine = warehouse.quarantine(source.surplus_table)
    base_marks = table.manifest().marks if overwrite_marks is None else overwrite_marks
    header_names = sorted({name for file in files for name in batch.headers[file]})
    header_names = [*base_marks.get("header_columns", {}), *header_names]
    column_mapping = build_column_mapping(source, header_names)

    def write_quarantine() -> None:
        # A run interrupted between the two table writes has already quarantined its files.
        quarantined_files = (
            quarantine.mark(LOADED_FILES, []) if overwrite_marks is None else []
        )
        new_files = sorted(files.keys() - quarantined_files)
        write = quarantine.append if overwrite_marks is None else quarantine.replace
        write(
            batch.surplus().filter(F.col(SOURCE_FILE).isin(new_files)),
            {LOADED_FILES: quarantined_files + new_files},
        )

    write = (
        partial(table.append, add_columns=True)
        if overwrite_marks is None
        else table.replace
    )
    write(
        bronze_rows(batch.records(source.name), column_mapping, batch.loaded_at),
        marks={
            **base_marks,
            LOADED_FILES: [*base_marks.get(LOADED_FILES, []), *files],
            "header_columns": {name: column_mapping[name] for name in header_names},
        },
        expected_rows=partial(batch.fitting, *files),
        once_accepted=write_quarantine,
    )


@scratch_scope()
def load_bronze(
    warehouse: Warehouse,
    csv_folder: str,
    sources: Sequence[Source] = SOURCES,
    file_prefix: str = "",
    marks: Watermarks | None = None,
    *,
    allow_missing: bool = False,
) -> None:
    """Overwrite each source's table from its files named `<file_prefix><source>_<anything>`.

    Columns are matched by name to each file's own header. Short records are padded with nulls and
    records with extra fields are quarantined. A table is published only if its row count matches the
    number of remaining records; otherwise nothing changes and `RowCountMismatchError` is raised.

    A source with no files fails the load before anything is overwritten, since that more often means
    a wrong folder or prefix than an empty source. With `allow_missing` its table is emptied instead.
    """
    spark = warehouse.spark
    source_files = filter_source_files(
        list_landed_files(spark, csv_folder), sources, file_prefix
    )
    files_by_source = {
        source: filter_source_files(source_files, [source], file_prefix)
        for source in sources
    }
    missing_sources = [source.name for source in sources if not files_by_source[source]]
    if missing_sources and not allow_missing:
        raise FileNotFoundError(
            f"{csv_folder} has no files for {', '.join(missing_sources)}"
        )
    batch = IngestBatch(
        scan_csv(spark, source_files, partial(source_name, prefix=file_prefix))
    )
    marks = {**(marks or {}), LOAD_ID: uuid4().hex}
    batch.store(
        lambda source: _write_source_tables(
            warehouse, source, files_by_source[source], batch, marks
        ),
        sources,
    )


@scratch_scope()
def append_new_files(
    warehouse: Warehouse,
    landed: Files,
    sources: Sequence[Source] = SOURCES,
    file_prefix: str = "",
) -> None:
    """Append the `landed` files not yet loaded to each source's table, using `load_bronze` rules."""
    spark = warehouse.spark
    loaded_files = {
        name
        for s in sources
        for name in warehouse.bronze(s.raw_table).mark(LOADED_FILES, [])
    }
    new_files = filter_source_files(
        {name: landed[name] for name in landed.keys() - loaded_files},
        sources,
        file_prefix,
    )
    if not new_files:
        return
    files_by_source = {
        source: files
        for source in sources
        if (files := filter_source_files(new_files, [source], file_prefix))
    }
    batch = IngestBatch(
        scan_csv(spark, new_files, partial(source_name, prefix=file_prefix))
    )
    batch.store(
        lambda source: _write_source_tables(
            warehouse, source, files_by_source[source], batch
        ),
        files_by_source,
    )


def _unpivot_columns(table: Table, source: Source) -> DataFrame:
    """Unpivot the header columns, adding a zero-weight row for each so that empty ones appear."""
    column_mapping = table.mark("header_columns")
    names = F.lit(list(column_mapping)).cast("array<string>").alias("column_name")
    values = (
        F.array(*map(quoted, column_mapping.values()))
        .cast("array<string>")
        .alias("value")
    )
    unpivoted_df = table.read().select(
        F.inline(F.arrays_zip(names, values)), F.lit(1).alias("rows")
    )
    placeholder_df = single_row_df(table.spark).select(
        F.explode(names), F.lit(None), F.lit(0)
    )
    return unpivoted_df.union(placeholder_df).withColumn(
        "source_name", F.lit(source.name)
    )


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived CSV files into Bronze and profile every column in their headers."""
    warehouse = Warehouse.temporary(spark)
    landing_folder = unpack_files(RawExportShop(spark, folder).landing_lines)
    load_bronze(warehouse, landing_folder, allow_missing=True)
    unpivoted_df = union_all(
        _unpivot_columns(warehouse.bronze(s.raw_table), s) for s in SOURCES
    )
    row_count, value = F.col("rows"), F.col("value")
    return (
        unpivoted_df.groupBy("source_name", "column_name", "value")
        .agg(F.sum(row_count).alias("rows"))
        .groupBy("source_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(row_count * F.coalesce(F.length(value), F.lit(0))).alias(
                "total_chars"
            ),
        )
    )


def csv_raw_scan(
    spark: SparkSession, folder: str, source: Source = CUSTOMERS
) -> DataFrame:
    """Return one source's archived CSV records exactly as written, with lineage columns."""
    landing_folder = unpack_files(
        RawExportShop(spark, folder).landing_lines.filter(matches_source(source))
    )
    records_df = scan_csv(spark, list_landed_files(spark, landing_folder)).records
    bronze_df = bronze_rows(
        records_df, build_column_mapping(source, []), datetime.now(UTC)
    )
    return bronze_df.select(*source.columns, SOURCE_FILE, INGESTED_AT)
