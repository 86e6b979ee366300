"""Deduplicate to one row or value per key, using partial aggregation before the shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.bitmaps import KeySet
from starloom.sources.scratch import materialize


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key according to `order_by`, with nulls sorting lowest.

    The result contains the keys, the `order_by` columns and the key's row count as `copies`.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("_winner"), F.count("*").alias("copies"))
        .select(*keys, "_winner.*", "copies")
    )


def resolve_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `greatest_per_key`, optimized for data where most keys are unique.

    Key hashes identify possible duplicates; all other rows skip the shuffle and sort. `df` is read
    more than once, so it should be materialized.
    """
    hashed = df.select(*keys, *order_by, F.xxhash64(*keys).alias("_hash"))
    duplicate_hashes = hashed.groupBy("_hash").count().filter(F.col("count") > 1)
    possible_duplicates, unique_rows = KeySet(duplicate_hashes, "_hash").sift(hashed)
    deduplicated = materialize(greatest_per_key(possible_duplicates, keys, order_by))
    return deduplicated.union(unique_rows.select(*keys, *order_by, F.lit(1)))


def mode_per_key(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Return the most frequent value per key, breaking ties by the smallest value.

    `counts` must have one row per key and value. The result contains the keys, the mode and its
    count, and `total`, the sum of all counts for the key.
    """
    mode = F.min(F.struct((-F.col(count_col)).alias("negated"), value_col))
    return (
        counts.groupBy(*keys)
        .agg(mode.alias("_best"), F.sum(count_col).alias("total"))
        .select(
            *keys,
            f"_best.{value_col}",
            (-F.col("_best.negated")).alias(count_col),
            "total",
        )
    )
