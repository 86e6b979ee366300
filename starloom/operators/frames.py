"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it starts no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single-row, single-partition DataFrame for selecting literals."""
    return spark.range(0, 1, numPartitions=1).select()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def null_cells(df: DataFrame) -> Column:
    """Return an aggregate expression that counts nulls across all columns of `df`."""
    return sum(F.count_if(df[i].isNull()) for i in range(len(df.columns))).alias(
        "null_cells"
    )
