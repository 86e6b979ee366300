"""Cube aggregation with exact distinct counts, without replicating rows for every grouping set."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize

# A task holds its cells in several sort orders at once, so memory use far exceeds the shuffle size.
_CELLS_PER_TASK = 200_000


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Return a cube with `grouping_level`, the dimensions, the `sums` and the `distinct` counts.

    `DataFrame.cube` would shuffle every row once per grouping level and distinct count. Instead,
    each id is pre-aggregated to the cells it occurs in, which never outnumber those in the result.
    At each level, the id is then flagged in exactly one of its cells per group. The flags are
    additive, so only the per-cell totals are cubed. All id columns must have the same type.
    """
    levels = range(2 ** len(dimensions))
    flags = {
        f"_mark_{level}": _is_first_in_group(dimensions, level) for level in levels
    }
    id_index = F.col("_counted")
    level = F.grouping_id().cast("int")
    cells_per_id = materialize(
        df.select(
            "*", F.posexplode(F.array(*distinct.values())).alias("_counted", "_id")
        )
        .groupBy(id_index, "_id", *dimensions)
        .agg(
            *(
                F.sum(F.when(id_index == 0, value)).alias(name)
                for name, value in sums.items()
            )
        )
    )
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        ceil(cells_per_id.count() / _CELLS_PER_TASK),
    )
    cell_totals = (
        cells_per_id.repartition(num_partitions, "_id", id_index)
        .withColumns(flags)
        .groupBy(id_index, *dimensions)
        .agg(*(F.sum(name).alias(name) for name in [*sums, *flags]))
    )
    counts = (
        F.array(*(F.sum(F.when(id_index == i, F.col(flag))) for flag in flags))[
            level
        ].alias(name)
        for i, name in enumerate(distinct)
    )
    return (
        cell_totals.cube(*dimensions)
        .agg(
            level.alias("grouping_level"),
            *(F.sum(name).alias(name) for name in sums),
            *counts,
        )
        .select("grouping_level", *dimensions, *sums, *distinct)
    )


def _is_first_in_group(dimensions: Sequence[str], level: int) -> Column:
    """Return 1 for a non-null id's first cell in each group at grouping `level`, otherwise 0."""
    group_cols = [
        name for bit, name in enumerate(reversed(dimensions)) if not level >> bit & 1
    ]
    # Any order that starts with the grouping columns works; prefer one that levels can share.
    rotations = [[*dimensions[i:], *dimensions[:i]] for i in range(len(dimensions))]
    order_by = next(
        (cols for cols in rotations if set(cols[: len(group_cols)]) == set(group_cols)),
        group_cols,
    )
    id_window = Window.partitionBy("_id", "_counted").orderBy(*order_by)
    is_first = F.row_number().over(id_window) == 1
    for name in group_cols:
        is_first |= ~F.lag(name).over(id_window).eqNullSafe(F.col(name))
    return (is_first & F.col("_id").isNotNull()).cast("int")
