"""Detect and mitigate data skew so that a hot key does not overload a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.bitmaps import KeySet
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.starloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the values of `columns` that are too frequent for one task."""

    columns: tuple[str, ...] = ()
    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contains_row(self) -> Column:
        """Return whether the row's key is hot. Null keys are hashed too, so this is never null."""
        return F.xxhash64(*self.columns).isin(*self.hashes) if self else F.lit(False)


NO_HOT_KEYS = HotKeys()


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys would fill over half an average shuffle partition.

    There can be at most twice as many hot keys as partitions, which bounds what the driver
    collects. Keys with fewer rows than `spark.starloom.hotKeyRows` are never worth splitting.
    The estimate only affects the query plan: results are the same whether or not a key is flagged.
    """
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    top_counts = dict(
        rows.select(*columns)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*columns).alias("hash"))
        .rollup("hash")
        .count()
        .filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"), "hash")
        .take(max_hot_keys + 1)
    )
    sample_size = top_counts.pop(None, 0)
    hot_hashes = sorted(
        key for key, count in top_counts.items() if count * max_hot_keys >= sample_size
    )
    return HotKeys(tuple(columns), tuple(hot_hashes))


def lookup(
    rows: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows whose keys may be skewed to a summary that was grouped or joined by the same keys.

    Adaptive query execution splits a skewed partition only if both sides of the join read directly
    from a shuffle. A plain join would reuse the summary's partitioning and prevent that, so the
    join keys are wrapped in an identity expression that hides it from the optimizer. This costs one
    shuffle of the summary, and only when it is too large to broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    wrapped_keys = {key: F.greatest(key, key) for key in join_keys}
    return rows.join(summary.withColumns(wrapped_keys), join_keys, how)


def repeat_per_match(rows: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Repeat each row once per key match in `reference_df`, like an inner join adding no columns.

    Nearly every key in a reference table occurs exactly once. Only the keys are compared, and the
    rows are joined to just the exceptions. This avoids shuffling the rows unless there are too many
    exceptions to broadcast.
    """
    match_counts = _count_key_matches(rows, reference_df, key).filter(
        F.col("_matches") != 1
    )
    exceptions_df = materialize(match_counts.select(key, F.col("_matches").cast("int")))
    if exceptions_df.count() <= _MAX_BROADCAST_KEYS:
        exceptions_df = F.broadcast(exceptions_df)
    repeat_expr = F.explode(
        F.array_repeat(F.lit(True), F.coalesce("_matches", F.lit(1)))
    )
    joined_df = rows.dropna(subset=key).join(exceptions_df, key, "left")
    return joined_df.withColumn("_matches", repeat_expr).drop("_matches")


def orphan_keys(rows: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Materialize the non-null keys missing from `reference_df`, with row counts as `uses`."""
    unmatched_df = _count_key_matches(rows, reference_df, key).filter(
        F.col("_matches") == 0
    )
    return materialize(unmatched_df.select(key, F.col("_uses").alias("uses")))


def exclude_keys(rows: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null or in `excluded_df`. Only possible matches are shuffled."""
    key_set = KeySet(excluded_df, key)
    candidates_df, unmatched_df = key_set.sift(rows.dropna(subset=key))
    # Use a left join because Spark would push an anti-join below the bitmap filter.
    flagged_df = candidates_df.join(
        key_set.values.withColumn("_unwanted", F.lit(True)), key, "left"
    )
    return unmatched_df.unionByName(
        flagged_df.filter(F.col("_unwanted").isNull()).drop("_unwanted")
    )


def _count_key_matches(rows: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Count each non-null key of `rows` in `rows` (`_uses`) and in `reference_df` (`_matches`)."""
    is_source = F.col("_own")
    return (
        rows.select(key, F.lit(True).alias("_own"))
        .union(reference_df.select(key, F.lit(False)))
        .dropna()
        .groupBy(key)
        .agg(
            F.count_if(is_source).alias("_uses"),
            F.count_if(~is_source).alias("_matches"),
        )
        .filter(F.col("_uses") > 0)
    )


def semi_join(
    rows: DataFrame, reference_df: DataFrame, key: str, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key occurs in `reference_df`. Duplicate keys there cause no fan-out."""
    return _filter_by_key(rows, reference_df, key, "left_semi", nulls_match)


def anti_join(
    rows: DataFrame, reference_df: DataFrame, key: str, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows with no key match in `reference_df`, the complement of `semi_join`."""
    return _filter_by_key(rows, reference_df, key, "left_anti", nulls_match)


def _filter_by_key(
    rows: DataFrame, reference_df: DataFrame, key: str, how: str, nulls_match: bool
) -> DataFrame:
    join_key = (F.struct(key) if nulls_match else F.col(key)).alias("_probe")
    distinct_keys = reference_df.select(join_key).distinct()
    return lookup(rows.select("*", join_key), distinct_keys, "_probe", how).drop(
        "_probe"
    )
