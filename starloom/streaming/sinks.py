"""Exactly-once writes from a stream into warehouse tables.

After a failure Spark retries the unfinished batch. To make writes idempotent, each table records
the last batch ID per stream in the same commit as the rows, and skips batches already committed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.session import overriding
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.tables import Watermarks, Table
from starloom.sources.warehouse import Warehouse

# Keep state on disk rather than on the executor heap, checkpoint only changes, and use one state
# store per join partition instead of four.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of the stream named `stream`."""

    stream: str
    number: int
    rows: DataFrame

    @property
    def marks(self) -> Watermarks:
        """The watermarks a table must record when it commits this batch."""
        return {f"batch:{self.stream}": self.number}

    def is_new_to(self, table: Table) -> bool:
        return table.mark(f"batch:{self.stream}", -1) < self.number

    def append_to(
        self, table: Table, df: DataFrame, *, add_columns: bool = False
    ) -> None:
        """Append rows derived from this batch, unless the table has already committed it."""
        if self.is_new_to(table):
            table.append(df, self.marks, add_columns=add_columns)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    commit_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `commit_batch` per batch, resuming from the checkpoint for `name`.

    With a trigger `interval` such as "1 minute" the query keeps running; without one it processes
    all available data and stops.
    """

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators must run exactly once per batch, even if the batch is skipped.
        commit_batch(MicroBatch(name, batch_id, materialize(batch_df, warehouse.spark)))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with overriding(warehouse.spark, _STATE_STORE_SETTINGS):
        return writer.start()
