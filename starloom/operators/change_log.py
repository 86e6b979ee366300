"""Apply a backlog of changes to an SCD Type 2 dimension as if each day were merged in order.

Merging day by day would rewrite the dimension once per day. Three properties allow a single pass:

* A change is back-dated if and only if it differs from a stored current version that starts later,
  since no earlier change can have closed that version.
* A version is closed by the first accepted change that differs from it, regardless of any
  intermediate changes.
* A change opens a version if and only if it closes one, or is the first change for a member with no
  current version.

Only the third is sequential. It is computed as a fold over each member's changes, which are
deduplicated to at most one per calendar day regardless of input volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.validity import fields_differ
from starloom.operators.dedupe import greatest_per_key
from starloom.operators.history import DimensionSpec
from starloom.operators.merge import (
    MergeResult,
    close_versions,
    incomplete_changes,
    invalid_change_reason,
)
from starloom.sources.scratch import materialize


def apply_change_log(
    versions: DataFrame, changes: DataFrame, dimension: DimensionSpec
) -> MergeResult:
    """Apply all changes, with the same result as one `merge_batch` per change date in order."""
    key = dimension.natural_key
    attributes = dimension.attributes
    logs = materialize(
        _build_change_logs(versions.filter("is_current"), changes, dimension)
    )

    stored_attrs = F.struct(*attributes)
    differing = F.filter(
        "_closers", lambda change: fields_differ(stored_attrs, change, attributes)
    )
    closing_date = F.array_min(differing["change_date"])
    closing_candidates = logs.select(key, "_closers")
    existing = close_versions(
        versions.join(closing_candidates, key, "left"), closing_date
    )

    closing_dates = (
        versions.filter("is_current")
        .join(closing_candidates, key)
        .groupBy(key)
        .agg(F.collect_set(closing_date).alias("_forced"))
    )
    forced_dates = F.coalesce("_forced", F.slice("_accepted.change_date", 1, 1))
    new_versions = (
        logs.join(closing_dates, key, "left")
        .select(key, "_accepted", forced_dates.alias("_forced"))
        .select(
            key,
            F.inline(
                _version_opening_changes(
                    F.col("_accepted"), F.col("_forced"), attributes
                )
            ),
        )
        .withColumnRenamed("change_date", "valid_from")
        .withColumn("is_current", F.col("valid_to").isNull())
    )

    back_dated = logs.select(
        key, F.inline("_back_dated"), F.lit("back_dated").alias("reason")
    )
    rejected = incomplete_changes(changes, dimension).unionByName(back_dated)
    return MergeResult(
        dimension, existing.select(*versions.columns), new_versions, rejected
    )


def _build_change_logs(
    current: DataFrame, changes: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Deduplicate changes per member and day into date-sorted `_accepted` and `_back_dated`."""
    key = dimension.natural_key
    attributes = dimension.attributes
    valid_changes = changes.filter(invalid_change_reason(dimension).isNull())
    daily_changes = greatest_per_key(
        valid_changes, [key, "change_date"], attributes
    ).select(key, F.struct("change_date", *attributes).alias("_change"))
    dated_versions = current.filter(F.col("valid_from").isNotNull()).select(
        key, F.struct("valid_from", *attributes).alias("_version")
    )

    def is_back_dated(change: Column) -> Column:
        return F.exists(
            "_versions",
            lambda version: (version["valid_from"] > change["change_date"])
            & fields_differ(version, change, attributes),
        )

    return (
        daily_changes.join(dated_versions, key, "left")
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_set("_change")).alias("_log"),
            F.collect_set("_version").alias("_versions"),
        )
        .select(
            key,
            F.filter("_log", lambda change: ~is_back_dated(change)).alias("_accepted"),
            F.filter("_log", is_back_dated).alias("_back_dated"),
        )
        .withColumn(
            "_closers",
            F.concat(*(_closers(F.col("_accepted"), attr) for attr in attributes)),
        )
    )


def _closers(change_log: Column, attribute: str) -> Column:
    """Return the earliest change for each of an attribute's first two distinct non-null values.

    Any value differs from at least one of the two, so no later change can be the first to differ
    on this attribute.
    """

    def append_if_distinct(acc: Column, change: Column) -> Column:
        is_distinct = F.forall(
            acc, lambda previous: previous[attribute] != change[attribute]
        )
        should_append = (F.size(acc) < 2) & change[attribute].isNotNull() & is_distinct
        return F.when(should_append, F.array_append(acc, change)).otherwise(acc)

    return F.aggregate(
        change_log, _empty_array_like(F.get(change_log, 0)), append_if_distinct
    )


def _version_opening_changes(
    change_log: Column, forced_dates: Column, attributes: Sequence[str]
) -> Column:
    """Return the changes that open a new version, each with its `valid_to`.

    A change on one of the `forced_dates` always opens a version, regardless of earlier changes.
    """

    def as_version(change: Column) -> Column:
        return change.withField("valid_to", F.lit(None).cast("date"))

    def apply_change(state: Column, change: Column) -> Column:
        change_date = change["change_date"]
        to_close = F.filter(
            state["open"], lambda version: fields_differ(version, change, attributes)
        )
        still_open = F.filter(
            state["open"], lambda version: ~fields_differ(version, change, attributes)
        )
        closed = F.transform(
            to_close, lambda version: version.withField("valid_to", change_date)
        )
        next_state = F.struct(
            F.concat(state["closed"], closed).alias("closed"),
            F.array_append(still_open, as_version(change)).alias("open"),
        )
        opens_version = (F.size(to_close) > 0) | F.array_contains(
            forced_dates, change_date
        )
        return F.when(opens_version, next_state).otherwise(state)

    empty_versions = _empty_array_like(as_version(F.get(change_log, 0)))
    initial_state = F.struct(
        empty_versions.alias("closed"), empty_versions.alias("open")
    )
    return F.aggregate(
        change_log,
        initial_state,
        apply_change,
        lambda state: F.concat(state["closed"], state["open"]),
    )


def _empty_array_like(element: Column) -> Column:
    return F.array_repeat(element, 0)
