"""Running aggregates and lag/lead values over ordered groups of any size.

A window processes each group in one task. That is the cheapest plan for regular groups, and is what
`WholeGroups` does. `SlicedGroups` gives the same results for groups too large for one task: it
range-partitions them, applies the window within each partition, and adjusts the result using one
summary row per group and partition. `scan_groups` routes each group to the appropriate strategy.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.money import AMOUNT_TYPE, add_amounts
from starloom.operators.skew import HotKeys, find_hot_keys
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize

Order = Sequence[Column | str]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _all(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class WholeGroups:
    """A window partitioned by `keys` and sorted by `order_by`. Each `add_` method adds a column."""

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Order):
        self._rows = df
        self._keys = keys
        self._window = Window.partitionBy(*keys).orderBy(*order_by)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._rows

    def regroup(self, df: DataFrame, order_by: Order) -> "WholeGroups":
        """Group a derived DataFrame by the same keys with a new, unique sort order."""
        return type(self)(df, self._keys, order_by)

    def add_previous(self, name: str, value: Column) -> None:
        """Add the previous row's value (lag), which is null on a group's first row."""
        self._add(name, F.lag(value).over(self._window))

    def add_next(self, name: str, value: Column) -> None:
        """Add the next row's value (lead), which is null on a group's last row."""
        self._add(name, F.lead(value).over(self._window))

    def add_running_max(self, name: str, value: Column) -> None:
        """Add the maximum non-null value up to and including the current row."""
        self._add(name, F.max(value).over(_cumulative_frame(self._window)))

    def add_running_sum(self, name: str, value: Column) -> None:
        """Add the sum up to and including the current row. `value` must not be null."""
        self._add(name, F.sum(value).over(_cumulative_frame(self._window)))

    def add_total(self, name: str, value: Column) -> None:
        """Add the sum over the whole group."""
        self._add(name, F.sum(value).over(_all(self._window)))

    def _add(self, name: str, value: Column) -> None:
        self._rows = self._rows.withColumn(name, value)


class SlicedGroups(WholeGroups):
    """A range-partitioned `WholeGroups` for a few very large groups, or a whole table (no keys).

    Rows that tie on `order_by` share a partition, so the sort order should be unique.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Order):
        self._slices = get_shuffle_partitions(df.sparkSession)
        position_cols = {
            "_group": F.struct(F.lit(0), *keys),
            "_slice": F.spark_partition_id(),
            "_place": F.monotonically_increasing_id(),
        }
        # Every action resamples the range bounds, so materialize to keep the partitioning stable.
        partitioned_df = materialize(
            df.repartitionByRange(self._slices, *keys, *order_by)
            .sortWithinPartitions(*keys, *order_by)
            .withColumns(position_cols)
        )
        super().__init__(partitioned_df, ["_slice", "_group"], ["_place"])
        self._keys = keys
        self._across = Window.partitionBy("_group").orderBy("_slice")
        self._is_dealt_out = False

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_group", "_slice", "_place", "_carried")

    def add_previous(self, name: str, value: Column) -> None:
        boundary_value = self._carry(
            F.max_by(value, "_place"), F.lag("_own").over(self._across)
        )
        is_first = F.lag("_place").over(self._window).isNull()
        self._add(
            name,
            F.when(is_first, boundary_value).otherwise(F.lag(value).over(self._window)),
        )

    def add_next(self, name: str, value: Column) -> None:
        boundary_value = self._carry(
            F.min_by(value, "_place"), F.lead("_own").over(self._across)
        )
        is_last = F.lead("_place").over(self._window).isNull()
        self._add(
            name,
            F.when(is_last, boundary_value).otherwise(F.lead(value).over(self._window)),
        )

    def add_running_max(self, name: str, value: Column) -> None:
        preceding_max = self._carry(
            F.max(value), F.max("_own").over(_before(self._across))
        )
        self._add(
            name,
            F.greatest(
                preceding_max, F.max(value).over(_cumulative_frame(self._window))
            ),
        )

    def add_running_sum(self, name: str, value: Column) -> None:
        preceding_sum = F.coalesce(F.sum("_own").over(_before(self._across)), F.lit(0))
        offset = self._carry(F.sum(value), preceding_sum)
        local_sum = F.sum(value).over(_cumulative_frame(self._window))
        is_amount = dict(self._rows.dtypes)["_carried"] == AMOUNT_TYPE
        self._add(
            name, add_amounts(offset, local_sum) if is_amount else offset + local_sum
        )

    def add_total(self, name: str, value: Column) -> None:
        self._add(
            name, self._carry(F.sum(value), F.sum("_own").over(_all(self._across)))
        )

    def _add(self, name: str, value: Column) -> None:
        # Repartition by ID, as hash partitioning would put several ranges in one task. Deferring
        # this until now avoids a shuffle for the first summary.
        if not self._is_dealt_out:
            self._rows = self._rows.repartitionById(self._slices, "_slice")
            self._is_dealt_out = True
        super()._add(name, value)

    def _carry(self, partition_agg: Column, cross_partition_expr: Column) -> Column:
        """Aggregate each group per partition as `_own`, and join back a window over the results.

        The broadcast has at most one row per shuffle partition plus one per group.
        """
        summary_df = materialize(
            self._rows.groupBy("_group", "_slice")
            .agg(partition_agg.alias("_own"))
            .select("_group", "_slice", cross_partition_expr.alias("_carried"))
        )
        self._rows = self._rows.drop("_carried").join(
            F.broadcast(summary_df), ["_group", "_slice"]
        )
        return F.col("_carried")


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    transform: Callable[[WholeGroups], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply `transform` to every ordered group, range-partitioning only the groups of hot keys.

    `df` is read more than once, so it should be materialized or cheap to compute.
    """
    if hot is None:
        hot = find_hot_keys(df, keys)
    regular_df = transform(WholeGroups(df.filter(~hot.contains_row()), keys, order_by))
    if not hot:
        return regular_df
    # A materialized row ID lets duplicate rows be split too, deterministically across task retries.
    hot_df = materialize(
        df.filter(hot.contains_row()).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    return regular_df.unionByName(
        transform(SlicedGroups(hot_df, keys, [*order_by, "_row"])).drop("_row")
    )
