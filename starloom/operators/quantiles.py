"""Exact and approximate discrete percentiles, which are always one of the observed values."""

from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import AMOUNT_TYPE
from starloom.operators.frames import single_row_df
from starloom.operators.ordered import SlicedGroups, WholeGroups, scan_groups
from starloom.sources.scratch import materialize


def histogram_percentiles(
    histogram: WholeGroups, value_col: str, percentiles: Mapping[str, int]
) -> list[Column]:
    """Build aggregates that select the value at rank ceil(n * p / 100) for each named percentile p.

    `histogram` is ordered by `value_col` with a `count` per value. Apply the aggregates to its rows.
    """
    histogram.add_running_sum("_reached", F.col("count"))
    histogram.add_total("_all", F.col("count"))
    return [
        F.min(
            F.when(F.col("_reached") * 100 >= F.col("_all") * p, F.col(value_col))
        ).alias(name)
        for name, p in percentiles.items()
    ]


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the `value_count` and named percentiles of each key's non-null values.

    Uses a cumulative count over each key's histogram, so a key's values are never collected in
    memory.
    """
    value_counts = materialize(
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )

    def aggregate_percentiles(histogram: WholeGroups) -> DataFrame:
        agg_exprs = histogram_percentiles(histogram, value_col, percentiles)
        return histogram.rows.groupBy(*keys).agg(
            F.sum("count").alias("value_count"), *agg_exprs
        )

    return scan_groups(value_counts, keys, [value_col], aggregate_percentiles)


def with_tiers(df: DataFrame, metrics: Mapping[str, Column], tiers: int) -> DataFrame:
    """Add a quantile tier per metric: 1 + floor(tiers * fraction of rows with a lower value).

    Unlike `ntile`, equal values get equal tiers. Only each tier's lower bound is collected, so `df`
    itself is never sorted. It is read twice, and metrics must not be null.
    """
    metric_exprs = {name: metric.cast(AMOUNT_TYPE) for name, metric in metrics.items()}
    unpivoted_df = df.withColumns(metric_exprs).unpivot(
        [], list(metrics), "merit", "value"
    )
    histogram = SlicedGroups(
        unpivoted_df.groupBy("merit", "value").count(), ["merit"], ["value"]
    )
    histogram.add_running_sum("reached", F.col("count"))
    tier = F.expr(f"int(1 + {tiers} * (reached - count) div {max(df.count(), 1)})")
    lower_bounds = histogram.rows.groupBy("merit", tier).agg(F.min("value")).collect()

    def assign_tier(name: str) -> Column:
        eligible_tiers = (
            F.when(metric_exprs[name] >= bound, n)
            for metric, n, bound in lower_bounds
            if metric == name
        )
        return F.array_max(F.array(F.lit(1), *eligible_tiers))

    return df.withColumns({name: assign_tier(name) for name in metrics})


def approximate_percentiles(
    df: DataFrame,
    amount_cols: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 2_000,
) -> DataFrame:
    """Return `value_count` and an observed `approx_value` for each amount column and percentile.

    One pass sketches all columns to a rank error of `1 / accuracy`, and a second maps the estimates
    back to exact amounts. Sketches hold doubles, so amounts equal to 15 digits may rank as ties.
    """
    result_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(percentile).alias("percentile"),
            F.lit(count).cast("bigint").alias("value_count"),
            F.lit(value).cast(AMOUNT_TYPE).alias("approx_value"),
        )
        for name, count, values in _estimate_percentiles(
            df, amount_cols, percentiles, accuracy
        )
        for percentile, value in zip(percentiles, values)
    ]
    return single_row_df(df.sparkSession).select(F.inline(F.array(*result_structs)))


def impute_medians(
    df: DataFrame, amount_cols: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Fill nulls in each amount column with its approximate median. All-null columns stay null.

    The medians become literals in the plan, so every task and retry uses the same values.
    """
    medians = _estimate_percentiles(df, amount_cols, [50], accuracy)
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(median).cast(AMOUNT_TYPE))
            for name, _, (median,) in medians
        }
    )


def _estimate_percentiles(
    df: DataFrame, amount_cols: Sequence[str], percentiles: Sequence[int], accuracy: int
) -> Iterator[tuple[str, int, Sequence[Decimal | None]]]:
    quantiles = [p / 100 for p in percentiles]
    sketch_exprs = (
        F.struct(
            F.count(name),
            F.percentile_approx(F.col(name).cast("double"), quantiles, accuracy),
        )
        for name in amount_cols
    )
    column_stats = dict(zip(amount_cols, df.agg(*sketch_exprs).first()))

    def find_observed_values(name: str) -> Column:
        estimates = column_stats[name][1] or [None] * len(percentiles)
        amount = F.col(name)
        return F.array(
            *(F.min(F.when(amount.cast("double") == e, amount)) for e in estimates)
        )

    for name, values in zip(
        amount_cols, df.agg(*map(find_observed_values, amount_cols)).first()
    ):
        yield name, column_stats[name][0], values
