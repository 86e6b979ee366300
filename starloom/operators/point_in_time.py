"""Join events to the dimension version that was valid on the event date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.validity import is_valid_on, has_valid_range
from starloom.operators.skew import HotKeys, find_hot_keys

_HOT_KEY_SALT_BUCKETS = 512


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    join_key: str,
    date_col: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each event to the version with the same `join_key` that was valid on `date_col`.

    `how` is "inner" or "left". The two sides must share only `join_key`, with the same type.

    This is an equi-join with the validity range as a residual predicate. A hot key's events would
    all go to one task and each be compared with all its versions, so hot keys are salted by date
    and each version is replicated to the salt buckets of the dates it covers.
    """
    if hot is None:
        hot = find_hot_keys(events, [join_key])
    candidates = versions.filter(has_valid_range())
    join_condition = (F.col(join_key) == F.col("_member")) & is_valid_on(
        F.col(date_col)
    )
    if hot:
        num_buckets = F.when(hot.contains_row(), _HOT_KEY_SALT_BUCKETS).otherwise(1)
        first_day = F.unix_date("valid_from")
        last_day = F.least(F.unix_date("valid_to"), first_day + num_buckets) - 1
        candidates = candidates.withColumn(
            "_day", F.explode(F.sequence(first_day, last_day))
        ).withColumn("_lane", F.pmod("_day", num_buckets))
        join_condition &= F.pmod(F.unix_date(date_col), num_buckets) == F.col("_lane")
    joined_df = events.join(
        candidates.withColumnRenamed(join_key, "_member"), join_condition, how
    )
    return joined_df.drop("_member", "_day", "_lane")
