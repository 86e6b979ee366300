"""Rebuild SCD Type 2 history from dated observations and validate its integrity."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.validity import has_valid_range, fields_differ
from starloom.operators.dedupe import all_not_null
from starloom.operators.ordered import WholeGroups, scan_groups
from starloom.operators.skew import HotKeys

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


@dataclass(frozen=True)
class DimensionSpec:
    """The column roles of an SCD Type 2 dimension. The order of `attributes` breaks ties."""

    surrogate_key: str
    natural_key: str
    attributes: tuple[str, ...]


def number_runs(groups: WholeGroups, tracked: Sequence[str]) -> DataFrame:
    """Add `run`, which numbers each group's runs of unchanged values: A A B A gives 1 1 2 3.

    A null tracked value does not count as a change, but the next row always starts a new run.
    """
    current_values = F.struct(*tracked)
    groups.add_previous("_before", current_values)
    continues_run = all_not_null(
        [f"_before.{name}" for name in tracked]
    ) & ~fields_differ(F.col("_before"), current_values, tracked)
    groups.add_running_sum("run", (~continues_run).cast("int"))
    return groups.rows.drop("_before")


def rebuild_history(
    observations: DataFrame,
    dimension: DimensionSpec,
    tracked: Sequence[str],
    observed_at: str,
    tiebreak: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build one version per member, run of `tracked` values and distinct attribute set in the run.

    A version starts on the day it was first observed and ends when the next one starts, so if two
    start on the same day, the first has an empty range. Null timestamps sort first, and a version
    with only null timestamps has a null `valid_from`. A null natural key is treated as a regular
    member. Surrogate keys are not assigned; `run`, `first_seen` and the attributes define the
    version order.
    """
    key = dimension.natural_key
    attributes = dimension.attributes

    def build_versions(groups: WholeGroups) -> DataFrame:
        version_starts = (
            number_runs(groups, tracked)
            .groupBy(key, "run", *attributes)
            .agg(F.min(observed_at).alias("first_seen"))
            .withColumn("valid_from", F.to_date("first_seen"))
        )
        versions = groups.regroup(version_starts, ["run", "first_seen", *attributes])
        versions.add_next("valid_to", F.col("valid_from"))
        return versions.rows.withColumn("is_current", F.col("valid_to").isNull())

    order_by = [observed_at, *tiebreak, *attributes]
    return scan_groups(
        observations.select(key, *order_by), [key], order_by, build_versions, hot
    )


def daily_history(
    snapshots: DataFrame,
    key: str,
    date_col: str,
    tracked: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Build versions from daily snapshots, starting a new one whenever a tracked value changes.

    Comparisons are null-safe. `summed` columns are summed over each version's days. The input must
    have one row per member and day, so the date range bounds each window, even for hot keys.
    """
    by_day = Window.partitionBy(key).orderBy(date_col)
    by_version = Window.partitionBy(key).orderBy("_version")
    state = F.struct(*tracked)
    is_new_version = ~state.eqNullSafe(F.lag(state).over(by_day))
    return (
        snapshots.withColumn("_starts", is_new_version.cast("int"))
        .withColumn("_version", F.sum("_starts").over(by_day))
        .groupBy(key, "_version", *tracked)
        .agg(
            F.min(date_col).alias("valid_from"),
            *(F.sum(name).alias(name) for name in summed),
        )
        .withColumn("valid_to", F.lead("valid_from").over(by_version))
        .withColumn("is_current", F.col("valid_to").isNull())
        .drop("_version")
    )


def find_history_violations(versions: DataFrame, key: str) -> DataFrame:
    """Return members that lack exactly one current version or have invalid or overlapping ranges.

    Versions are first aggregated by start date. A version overlaps another if they share a start
    date, an earlier one ends after it starts, or it ends after the next one starts. This avoids a
    self-join.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    open_end_sentinel = F.lit(2**31 - 1)
    stats_by_start = versions.groupBy(key, "valid_from").agg(
        F.count("*").alias("versions"),
        F.count_if("is_current").alias("current_versions"),
        F.count_if(start.isNull()).alias("undated_versions"),
        F.count_if(start == end).alias("empty_versions"),
        F.count_if(start > end).alias("inverted_versions"),
        F.count_if(has_valid_range()).alias("_covering"),
        F.max(
            F.when(has_valid_range(), F.coalesce(F.unix_date(end), open_end_sentinel))
        ).alias("_reach"),
    )
    preceding_window = Window.partitionBy(key).rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_day = F.when(F.col("_covering") > 0, F.unix_date(start))
    has_overlap = (
        (F.col("_covering") > 1)
        | (F.max("_reach").over(preceding_window.orderBy(start)) > start_day)
        | (
            F.min(start_day).over(preceding_window.orderBy(start.desc()))
            < F.col("_reach")
        )
    )
    overlap_count = F.when(has_overlap, F.col("_covering")).otherwise(0)
    violation_cols = [
        "undated_versions",
        "empty_versions",
        "inverted_versions",
        "overlapping_versions",
    ]
    return (
        stats_by_start.withColumn("overlapping_versions", overlap_count)
        .groupBy(key)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ["versions", "current_versions", *violation_cols]
            )
        )
        .filter((F.col("current_versions") != 1) | (F.greatest(*violation_cols) > 0))
    )
