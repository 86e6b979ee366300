"""Generate dense, deterministic surrogate keys without moving all rows to a single partition."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordered import Order, WholeGroups, scan_groups
from starloom.operators.skew import HotKeys
from starloom.sources.scratch import materialize

# monotonically_increasing_id is the partition id followed by a row counter of this many bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, output_col: str, order_by: Order, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at `after + 1`.

    Rows are sorted in parallel and materialized with their position within each partition. Only
    partition sizes are collected to the driver, to convert those positions to global row numbers.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=after + 1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return indexed.withColumn(
        output_col,
        partition_offset + F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1),
    )


def max_key(df: DataFrame, key: str) -> int:
    """Return the highest key in use, or 0 for an empty table."""
    return df.agg(F.max(key)).first()[0] or 0


def key_range_filter(keys_df: DataFrame, key: str, max_ranges: int = 32) -> Column:
    """Build a range predicate that covers every `key` in `keys_df` and supports Parquet pushdown.

    It has at most `max_ranges` ranges regardless of the number of keys. Scans of a table clustered
    by the key skip files outside those ranges; a join is still needed to select the exact rows.
    """
    partitioned = (
        keys_df.select(key).dropna().distinct().repartitionByRange(max_ranges, key)
    )
    bounds = (
        partitioned.groupBy(F.spark_partition_id())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_, (F.col(key).between(low, high) for _, low, high in bounds), F.lit(False)
    )


def reuse_surrogate_keys(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    identity: Sequence[str],
    tiebreak: Order,
    after: int,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Assign surrogate keys to `new_df`, reusing the keys of matching rows in `old_df`.

    Rows match by null-safe equality on `identity`; multiple matches are paired one-to-one in
    `tiebreak` order. Unmatched rows get consecutive keys starting at `after + 1`. `old_df` must
    have the columns of `new_df` plus `key`. The result has those columns and `previous_key`, which
    is null for unmatched rows. `hot` can supply known hot keys for a subset of the `identity`
    columns to skip hot key detection.
    """
    existing = old_df.select(*new_df.columns, F.col(key).alias("previous_key"))
    combined = existing.unionByName(new_df, allowMissingColumns=True)
    is_old = F.col("previous_key").isNotNull()

    def match_by_rank(groups: WholeGroups) -> DataFrame:
        groups.add_running_sum("_old", is_old.cast("int"))
        groups.add_running_sum("_new", (~is_old).cast("int"))
        rank = F.when(is_old, F.col("_old")).otherwise(F.col("_new")).alias("_turn")
        return groups.rows.groupBy(*identity, rank).agg(
            F.max("previous_key").alias("previous_key"),
            F.max(F.when(~is_old, F.struct(*new_df.columns))).alias("_values"),
        )

    paired = scan_groups(
        combined, identity, [*tiebreak, "previous_key"], match_by_rank, hot
    )
    new_rows = materialize(
        paired.filter(F.col("_values").isNotNull()).select(
            "_values.*", "previous_key", "_turn"
        )
    )
    matched = new_rows.filter(is_old).withColumn(key, F.col("previous_key"))
    unmatched = number_rows(new_rows.filter(~is_old), key, [*identity, "_turn"], after)
    return matched.unionByName(unmatched).drop("_turn")
