"""Convert amounts between grains: add group totals to rows, and allocate group amounts to rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import share_rounded
from starloom.operators.ordered import Order, WholeGroups, scan_groups
from starloom.operators.skew import HotKeys, lookup
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize

AggregatesByGrain = Mapping[tuple[str, ...], Mapping[str, Column]]


def with_group_totals(
    df: DataFrame, aggs_by_grain: AggregatesByGrain, hot: HotKeys
) -> DataFrame:
    """Add aggregates of coarser grains to every row, without changing the row count.

    `aggs_by_grain` maps non-null key columns to named aggregates, and each grain must include the
    columns of `hot`. Regular groups use window functions, which share one shuffle. Hot groups are
    aggregated in parallel and joined back instead.
    """
    regular_df = df.filter(~hot.contains_row())
    for keys in sorted(aggs_by_grain, key=len):
        window = Window.partitionBy(*keys)
        regular_df = regular_df.withColumns(
            {name: expr.over(window) for name, expr in aggs_by_grain[keys].items()}
        )
    if not hot:
        return regular_df
    # Repartition round-robin: a hot group's rows compress too well to be balanced by byte size.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_df = enriched_df = materialize(
        df.filter(hot.contains_row()).repartition(num_partitions)
    )
    for keys, aggs in aggs_by_grain.items():
        summary_df = hot_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
        enriched_df = lookup(enriched_df, summary_df, keys)
    return regular_df.unionByName(enriched_df)


def allocate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    amount_col: str,
    weight_col: str,
    name: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Allocate each group's integer `amount_col` across its rows in proportion to `weight_col`.

    The amount is repeated on every row of its group. Weights are non-negative integers; if all are
    0 the split is even. Each row gets the increase in the rounded cumulative share, so the
    allocations always sum to the amount.
    """

    def allocate_within_groups(groups: WholeGroups) -> DataFrame:
        groups.add_total("_weights", F.col(weight_col))
        row_weight = F.when(F.col("_weights") == 0, 1).otherwise(F.col(weight_col))
        groups.add_total("_all", row_weight)
        groups.add_running_sum("_reached", row_weight)

        def prorate(cumulative_weight: Column) -> Column:
            return share_rounded(F.col(amount_col), cumulative_weight, F.col("_all"))

        allocation = prorate(F.col("_reached")) - prorate(
            F.col("_reached") - row_weight
        )
        return groups.rows.withColumn(name, allocation).drop(
            "_weights", "_all", "_reached"
        )

    return scan_groups(df, keys, order_by, allocate_within_groups, hot)
