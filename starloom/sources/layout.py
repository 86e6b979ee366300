"""Table partitioning, bucketing and clustering."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import with_narrow_amounts
from starloom.session import get_shuffle_partitions

Partition = date | int


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by a date `column`, or by hash bucket of any column when `buckets` is set.

    This lets a job read and rewrite only the affected partitions. With `cluster_by`, rows are
    sorted across all files in a partition.
    """

    column: str
    buckets: int | None = None
    cluster_by: Sequence[str] = ()

    @property
    def folder_column(self) -> str:
        """The partition column used in folder names."""
        return "bucket" if self.buckets else self.column

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to avoid small files while splitting large partitions across writers."""
        df = self._labelled(df)
        if self.cluster_by:
            return with_narrow_amounts(df, self._clustered, but=self.cluster_by)
        return df if self.buckets == 1 else df.hint("rebalance", self.folder_column)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the partition values in `df`, bounded by the number of dates or buckets."""
        if self.buckets == 1:
            return [0]
        partitions_df = (
            self._labelled(df).select(self.folder_column).dropna().distinct()
        )
        return sorted(row[0] for row in partitions_df.collect())

    def folders_of(
        self, partitions: Collection[Partition], paths: Collection[str]
    ) -> list[str]:
        """Return the folder or file paths that belong to any of `partitions`."""
        partition_names = {
            f"{self.folder_column}={partition}" for partition in partitions
        }
        return [path for path in paths if path.split("/")[1] in partition_names]

    def _clustered(self, df: DataFrame) -> DataFrame:
        sort_columns = (self.folder_column, *self.cluster_by)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        # Break ties by source partition ID so heavily duplicated keys can be split across tasks.
        partitioned_df = df.repartitionByRange(
            num_partitions, *sort_columns, F.spark_partition_id()
        )
        return partitioned_df.sortWithinPartitions(*sort_columns)

    def _labelled(self, df: DataFrame) -> DataFrame:
        if not self.buckets:
            return df
        return df.withColumn(
            "bucket", F.pmod(F.xxhash64(self.column), F.lit(self.buckets))
        )
