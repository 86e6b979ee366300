"""Periodic snapshots. Window partitions hold one row per date, so the date range bounds them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Stock:
    """A quantity that each row contributes over [`start`, `end`). A null `end` is open-ended."""

    start: Column
    end: Column
    quantity: Column


def stock_levels(
    df: DataFrame, keys: Sequence[str], stocks: Mapping[str, Stock]
) -> DataFrame:
    """Return each stock's running balance per key on every date (`since`) with a stock movement.

    Each row is converted to an inflow and an outflow, which are netted per date. This avoids
    exploding a row for every day of its interval.
    """

    def build_movement(stock_name: str, day: Column, is_outflow: bool) -> Column:
        stock = stocks[stock_name]
        has_duration = (stock.start < stock.end) | (
            stock.start.isNotNull() & stock.end.isNull()
        )
        deltas = (
            F.when(
                F.lit(name == stock_name),
                -spec.quantity if is_outflow else spec.quantity,
            ).alias(name)
            for name, spec in stocks.items()
        )
        return F.struct(F.when(has_duration, day).alias("since"), *deltas)

    movements = [
        build_movement(name, day, is_outflow)
        for name, stock in stocks.items()
        for day, is_outflow in ((stock.start, False), (stock.end, True))
    ]
    running_window = Window.partitionBy(*keys).orderBy("since")
    return (
        df.select(*keys, F.inline(F.array(*movements)))
        .filter(F.col("since").isNotNull())
        .groupBy(*keys, "since")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in stocks))
        .withColumns({name: F.sum(name).over(running_window) for name in stocks})
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    output_col: str,
    unit: str = "DAY",
    until: Column | None = None,
) -> DataFrame:
    """Forward-fill each row every `unit` until its key's next row, with the date in `output_col`.

    `df` must have one row per key and `start_col` date. A key's last row is filled through `until`.
    """
    next_start = F.lead(start_col).over(Window.partitionBy(*keys).orderBy(start_col))
    end_date = F.coalesce(
        F.date_sub(next_start, 1), F.col(start_col) if until is None else until
    )
    dates = F.sequence(start_col, "_last", F.expr(f"INTERVAL 1 {unit}"))
    return (
        df.withColumn("_last", end_date)
        .withColumn(output_col, F.explode(dates))
        .drop("_last")
    )
