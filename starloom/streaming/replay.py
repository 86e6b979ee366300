"""Replay stored rows through a streaming job one batch at a time, for backfills or testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.frames import union_all
from starloom.schemas import INGESTED_AT
from starloom.session import overriding
from starloom.sources.filesystem import FileSystem
from starloom.sources.scratch import create_scratch_folder

NUM_BATCHES = 3
# One concurrent file writer per batch lets tasks write without first sorting and spilling rows.
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(NUM_BATCHES + 1)
}


def batch_by_load_time(*raw_dfs: DataFrame) -> Column:
    """Return a batch ID column that splits rows into roughly equal batches by load time."""
    load_time = F.unix_seconds(INGESTED_AT)
    quantiles = [n / NUM_BATCHES for n in range(1, NUM_BATCHES)]
    load_times_df = union_all(df.select(INGESTED_AT) for df in raw_dfs)
    boundaries = (
        load_times_df.agg(F.percentile_approx(load_time, quantiles, 100)).first()[0]
        or []
    )
    return sum(
        ((load_time > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


def batch_arbitrarily(df: DataFrame) -> Column:
    """Return a hash-based batch ID column that is independent of any column's sort order."""
    return F.pmod(F.xxhash64(*df.columns), F.lit(NUM_BATCHES))


class Replay:
    """Replays `df` as a file `stream` with the same schema, batched by `batch_id_col`."""

    def __init__(self, df: DataFrame, batch_id_col: Column):
        spark = df.sparkSession
        root = create_scratch_folder(spark, "replay")
        self._waiting = f"{root}/waiting"
        self._inbox = f"{root}/inbox"
        self._files = FileSystem(spark, root)
        self._files.make_folder(self._inbox)
        batched_df = df.withColumn("delivery", batch_id_col)
        with overriding(spark, _UNSORTED_WRITE_SETTINGS):
            batched_df.write.partitionBy("delivery").parquet(self._waiting)
        reader = spark.readStream.schema(df.schema)
        self.stream = reader.parquet(self._inbox, recursiveFileLookup=True)

    def deliver(self, batch_id: int) -> None:
        staged_path = f"{self._waiting}/delivery={batch_id}"
        if self._files.exists(staged_path):
            self._files.move(staged_path, f"{self._inbox}/{batch_id}")


def run_replays(
    replays: Sequence[Replay], start_query: Callable[[], StreamingQuery]
) -> None:
    """For each batch, land its files, start the query from its checkpoint and await termination."""
    for batch_id in range(NUM_BATCHES):
        for replay in replays:
            replay.deliver(batch_id)
        start_query().awaitTermination()
