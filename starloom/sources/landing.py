"""List files in a landing folder and restore files that were archived line by line.

A file too large for one writer may arrive as a `file_name=<name>` folder of part files. The parts
are concatenated in name order and treated as a single logical file, `<name>`.
"""

from collections.abc import Iterable, Mapping
from posixpath import basename
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.filesystem import FileSystem
from starloom.sources.scratch import create_scratch_folder

# Maps file names to paths.
Files = Mapping[str, str]

_FILE_PARTITION_PREFIX = "file_name="
_SINGLE_PART_WRITE_OPTIONS = {
    "maxRecordsPerFile": 0,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def list_landed_files(spark: SparkSession, folder: str) -> Files:
    """List all files in a landing folder, including hidden ones."""
    fs = FileSystem(spark, folder)
    root, files = fs.absolute(folder), {}
    for entry, is_folder in sorted(fs.entries(folder).items()):
        if not is_folder:
            files[entry] = f"{root}/{entry}"
        elif entry.startswith(_FILE_PARTITION_PREFIX):
            files[unquote(entry.removeprefix(_FILE_PARTITION_PREFIX))] = (
                f"{root}/{entry}"
            )
    return files


def is_hidden(path: str) -> bool:
    """Check whether Spark's readers ignore a file because of its name."""
    return basename(path).startswith(("_", ".")) or path.endswith("._COPYING_")


def file_names(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a `file_name` column and one row per name."""
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(list(names), pa.string())})
    )


def extract_file_name(uri: Column) -> Column:
    """Extract the logical file name from the URI of a landed file or one of its parts."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    parent, name = (
        percent_decode(F.split_part(uri, F.lit("/"), F.lit(n))) for n in (-2, -1)
    )
    partition_value = percent_decode(
        F.substr(parent, F.lit(len(_FILE_PARTITION_PREFIX) + 1))
    )
    return F.when(parent.startswith(_FILE_PARTITION_PREFIX), partition_value).otherwise(
        name
    )


def unpack_files(lines_df: DataFrame) -> str:
    """Restore files from `file_name`, `line_no` and `line_text` rows and return the new folder.

    Each file is written in parts, with the number of tasks depending on its size.
    """
    landing_path = f"{create_scratch_folder(lines_df.sparkSession, 'landing')}/files"
    sorted_df = lines_df.orderBy("file_name", "line_no").select(
        "file_name", "line_text"
    )
    sorted_df.write.partitionBy("file_name").options(**_SINGLE_PART_WRITE_OPTIONS).text(
        landing_path
    )
    return landing_path
