"""Spark session configuration required for correct results and efficient query plans."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Input = TypeVar("Input")
Output = TypeVar("Output")

_REQUIRED_SETTINGS = {
    # Source timestamps are timezone-naive UTC, and all dates are derived from them in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Equi-joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied unless already set on the session.
_DEFAULT_SETTINGS = {
    # Duplicate rows compress very well, so file size alone would not bound the rows per task.
    "spark.sql.files.maxRecordsPerFile": "5000000",
    # Use a shuffled hash join when every partition of one side is this small, avoiding two sorts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # By default, Spark launches one listing task per date partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Unlike the default encoding, this has Parquet statistics, so timestamp filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # String IDs make up most of every table, and the default codec barely compresses them.
    "spark.sql.parquet.compression.codec": "zstd",
}

# Applied only to sessions started by this library.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any unset defaults to an existing session."""
    defaults = {
        k: v for k, v in _DEFAULT_SETTINGS.items() if spark.conf.get(k, None) is None
    }
    for name, value in (defaults | _REQUIRED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. Master and sizing come from `settings` or from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return configure_session(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, job: Callable[[Input], Output], inputs: Iterable[Input]
) -> list[Output]:
    """Run a job concurrently on a few independent inputs so stragglers do not idle executors.

    Waits for all jobs to finish, then raises the first failure, if any, in `inputs` order.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(job), item)
            for item in inputs
        ]
    return [future.result() for future in futures]


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
