"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A result written there outlives any executor, and its readers get true sizes, column pruning and
filter pushdown, which neither a cache nor an RDD checkpoint gives them.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.filesystem import FileSystem, OwnFolder

_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder, deleted when its `scratch_scope` ends or else at application exit."""
    root = _get_scratch_root(spark)
    folder = FileSystem(spark, root).new_folder(f"{root}/{prefix}-{uuid4().hex}")
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in a `with` block or decorated function when it exits.

    Intended for jobs that publish all their results, so long sessions do not fill the disk.
    """
    folders: list[OwnFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet to truncate lineage, then reload in `reader` or the same session."""
    spark = reader or rows.sparkSession
    path = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
