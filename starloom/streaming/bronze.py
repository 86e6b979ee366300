"""Watch a landing folder and append each new CSV file to Bronze exactly once."""

from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.jobs.bronze import LOAD_ID, append_new_files, matches_source
from starloom.plans.shop import RawExportShop
from starloom.schemas import INGESTED_AT, ITEMS, SOURCE_FILE, Source
from starloom.sources.landing import list_landed_files, unpack_files
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.warehouse import Warehouse
from starloom.streaming.sinks import MicroBatch, start_stream


def start_bronze_stream(
    warehouse: Warehouse,
    csv_folder: str,
    source: Source,
    file_prefix: str = "",
    files_per_batch: int = 1_000,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest the source's files as they arrive, using the same rules as the batch load.

    Files must land atomically. The stream only discovers paths, at most `files_per_batch` at a
    time; files not yet ingested are then read in parallel. After a batch load replaces the table,
    the next start rescans the whole folder.
    """
    spark = warehouse.spark
    table = warehouse.bronze(source.raw_table)
    table.ensure(source.raw_schema)

    def commit_batch(batch: MicroBatch) -> None:
        paths = {
            path
            for row in batch.rows.collect()
            for path in (row.path, dirname(row.path))
        }
        landed_files = list_landed_files(spark, csv_folder)
        batch_files = {
            name: path for name, path in landed_files.items() if path in paths
        }
        append_new_files(warehouse, batch_files, [source], file_prefix)

    file_paths_df = (
        spark.readStream.format("binaryFile")
        .schema(spark.read.format("binaryFile").load([]).schema)
        # The default maxFileAge skips files modified more than a week before the newest file.
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .load(csv_folder)
        .select("path")
    )
    name = f"{source.raw_table}-{table.mark(LOAD_ID, 'first')}"
    return start_stream(warehouse, name, file_paths_df, commit_batch, interval)


def stream_bronze_files(
    spark: SparkSession, folder: str, source: Source = ITEMS
) -> DataFrame:
    """Stream the source's archived files in two runs with a restart; return the Bronze table."""
    warehouse = Warehouse.temporary(spark)
    landing_folder = create_scratch_folder(spark, "inbox")
    staging_folder = unpack_files(
        RawExportShop(spark, folder).landing_lines.filter(matches_source(source))
    )
    names = warehouse.files.names(staging_folder)[::-1]
    for file_batch in (names[: len(names) // 2], names[len(names) // 2 :]):
        for name in file_batch:
            warehouse.files.move(f"{staging_folder}/{name}", f"{landing_folder}/{name}")
        start_bronze_stream(warehouse, landing_folder, source).awaitTermination()
    bronze_df = warehouse.bronze(source.raw_table).read()
    return bronze_df.select(*source.columns, SOURCE_FILE, INGESTED_AT)
