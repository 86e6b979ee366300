"""Merge one batch of changes into an SCD Type 2 dimension.

A change has the dimension's natural key, its attributes and a `change_date`. It *differs* from a
version if an attribute is non-null on both sides and unequal, so a null never triggers an update.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.validity import fields_differ
from starloom.operators.history import DimensionSpec
from starloom.operators.keys import number_rows
from starloom.operators.skew import lookup
from starloom.sources.scratch import materialize


@dataclass(frozen=True)
class MergeResult:
    """The result of merging a batch of changes into a dimension."""

    dimension: DimensionSpec
    existing: DataFrame
    """All existing versions with their surrogate keys; those replaced by a change are closed."""
    opened: DataFrame
    """The new versions, which have no surrogate key yet."""
    refused: DataFrame
    """The rejected changes, each with its `reason`."""

    def keyed(self, after: int) -> DataFrame:
        """Return the full updated dimension, assigning new surrogate keys from `after + 1`."""
        order_by = [self.dimension.natural_key, "valid_from"]
        new_versions = number_rows(
            self.opened, self.dimension.surrogate_key, order_by, after
        )
        return self.existing.unionByName(new_versions)


def invalid_change_reason(dimension: DimensionSpec) -> Column:
    """Return why a change is invalid: 'null_key', 'null_date', or null if it is valid."""
    return F.when(F.col(dimension.natural_key).isNull(), "null_key").when(
        F.col("change_date").isNull(), "null_date"
    )


def incomplete_changes(changes: DataFrame, dimension: DimensionSpec) -> DataFrame:
    """Return the changes with a null natural key or date, each with its `reason`."""
    return changes.withColumn("reason", invalid_change_reason(dimension)).filter(
        F.col("reason").isNotNull()
    )


def close_versions(versions: DataFrame, closing_date: Column) -> DataFrame:
    """Close each current version for which `closing_date` is not null."""
    end_date = F.when(F.col("is_current"), closing_date)
    is_current = F.col("is_current") & end_date.isNull()
    return versions.withColumns(
        {"valid_to": F.coalesce(end_date, "valid_to"), "is_current": is_current}
    )


def _change_struct(dimension: DimensionSpec) -> Column:
    return F.struct("change_date", *dimension.attributes)


def _classify_latest_changes(
    versions: DataFrame, changes: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Return each natural key's latest valid change (`_latest`) and classification (`_verdict`)."""
    key = dimension.natural_key
    attributes = dimension.attributes
    latest_changes = (
        changes.filter(invalid_change_reason(dimension).isNull())
        .groupBy(key)
        .agg(F.max(_change_struct(dimension)).alias("_latest"))
    )
    current_values = F.struct(*attributes)
    change = F.col("_latest")
    has_changed = fields_differ(current_values, change, attributes)
    action = (
        F.when(
            F.bool_or(has_changed & (F.col("valid_from") > change["change_date"])),
            "back_dated",
        )
        .when(F.bool_or(has_changed), "changed")
        .when(
            F.bool_or(current_values == change.dropFields("change_date")), "unchanged"
        )
        .otherwise("null_only")
    )
    matched_df = (
        lookup(versions.filter("is_current"), latest_changes, key, "inner")
        .groupBy(key)
        .agg(action.alias("_verdict"))
    )
    return latest_changes.join(matched_df, key, "left").fillna({"_verdict": "new"})


def _with_action(
    changes: DataFrame, classified_df: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    latest_action = F.when(
        _change_struct(dimension) == F.col("_latest"), F.col("_verdict")
    )
    action = F.coalesce(
        invalid_change_reason(dimension), latest_action, F.lit("superseded")
    )
    joined_df = lookup(changes, classified_df, dimension.natural_key)
    return joined_df.select(*changes.columns, action.alias("action"))


def classify_changes(
    versions: DataFrame, changes: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Deduplicate changes, adding their count (`copies`) and the `action` `merge_batch` would take.

    Only 'new' and 'changed' modify the dimension. 'null_key', 'null_date' and 'back_dated' are
    rejected. 'superseded', 'unchanged' and 'null_only' (unequal only because of nulls) are no-ops.
    """
    deduplicated_df = changes.groupBy(*changes.columns).agg(
        F.count("*").alias("copies")
    )
    return _with_action(
        deduplicated_df,
        _classify_latest_changes(versions, changes, dimension),
        dimension,
    )


def merge_batch(
    versions: DataFrame,
    changes: DataFrame,
    dimension: DimensionSpec,
    *,
    allow_back_dated: bool = False
) -> MergeResult:
    """Apply the latest change for each natural key. The merge is idempotent.

    The change closes every current version it differs from and inserts one new version. A key with
    no current version just gets the insert. Unless `allow_back_dated` is set, a change dated before
    a version it would close is rejected, because it would invert that version's validity range.
    """
    key = dimension.natural_key
    attributes = dimension.attributes
    classified_df = materialize(_classify_latest_changes(versions, changes, dimension))
    if allow_back_dated:
        classified_df = classified_df.replace("back_dated", "changed", "_verdict")
    action = F.col("_verdict")
    change = F.col("_latest")

    existing_versions = close_versions(
        versions.join(classified_df.filter(action == "changed"), key, "left"),
        F.when(
            fields_differ(F.struct(*attributes), change, attributes),
            change["change_date"],
        ),
    )
    new_versions = (
        classified_df.filter(action.isin("new", "changed"))
        .select(key, "_latest.*")
        .withColumnRenamed("change_date", "valid_from")
        .withColumns({"valid_to": F.lit(None).cast("date"), "is_current": F.lit(True)})
    )
    rejected_df = (
        _with_action(changes, classified_df.filter(action == "back_dated"), dimension)
        .filter(F.col("action") != "superseded")
        .withColumnRenamed("action", "reason")
    )
    return MergeResult(
        dimension,
        existing_versions.select(*versions.columns),
        new_versions,
        rejected_df,
    )


def change_feed(
    before: DataFrame, after: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Return the rows of `after` that merges have updated or inserted since `before`.

    The `change` column is 'closed', 'new_member' (the key had no current version) or 'successor'.
    """
    surrogate_key = dimension.surrogate_key
    natural_key = dimension.natural_key
    was_current = F.col("_was_current")
    changed_df = after.join(
        before.select(surrogate_key, F.col("is_current").alias("_was_current")),
        surrogate_key,
        "left",
    )
    changed_df = changed_df.filter(
        was_current.isNull() | (was_current != F.col("is_current"))
    )
    existing_keys = (
        before.filter("is_current")
        .select(natural_key, F.lit(True).alias("_known"))
        .distinct()
    )
    change_type = F.when(was_current, "closed").when(F.col("_known"), "successor")
    return lookup(changed_df, existing_keys, natural_key).select(
        *after.columns, change_type.otherwise("new_member").alias("change")
    )
