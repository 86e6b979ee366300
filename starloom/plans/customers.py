"""The SCD Type 2 customer dimension, with history rebuilt from the address on each order."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedupe import all_not_null, greatest_per_key
from starloom.operators.history import daily_history, number_runs, rebuild_history
from starloom.operators.keys import reuse_surrogate_keys, number_rows
from starloom.operators.ordered import WholeGroups, scan_groups
from starloom.operators.point_in_time import point_in_time_join
from starloom.operators.skew import HotKeys, find_hot_keys, semi_join, anti_join, lookup
from starloom.schemas import (
    ADDRESS,
    CITY,
    CUSTOMER_DIMENSION,
    DIM_CUSTOMERS_COLUMNS,
    PERSON,
    SALE_DATE,
)
from starloom.sources.scratch import materialize

_PURCHASED_AT = "order_purchase_timestamp"
_ATTRIBUTES = CUSTOMER_DIMENSION.attributes
_VERSION_COLUMNS = DIM_CUSTOMERS_COLUMNS[1:]


def join_orders_to_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner-join typed orders to their customer records on `customer_id`."""
    return lookup(customers, orders, "customer_id", "inner").select(
        "order_id",
        "order_status",
        _PURCHASED_AT,
        F.to_date(_PURCHASED_AT).alias(SALE_DATE),
        F.to_date("order_delivered_customer_date").alias("order_delivered_date"),
        PERSON,
        *ADDRESS,
    )


class Purchases:
    """The result of `join_orders_to_customers`, materialized once for the dimension and the fact."""

    def __init__(self, orders: DataFrame, customers: DataFrame):
        self.rows = materialize(join_orders_to_customers(orders, customers))

    @cached_property
    def hot_people(self) -> HotKeys:
        """The hot keys of customers with too many purchases for one task."""
        return find_hot_keys(self.rows, [PERSON])

    def history(self) -> DataFrame:
        """Build customer versions without surrogate keys.

        A run is a series of consecutive purchases in one city; each address within it is a version.
        """
        return self._history_of(self.rows)

    def stays(self) -> DataFrame:
        """Return the city, first and last purchase, and purchase count per customer and `history` run."""

        def aggregate_runs(groups: WholeGroups) -> DataFrame:
            runs_df = number_runs(groups, [CITY]).withColumnRenamed(
                "run", "stay_number"
            )
            return runs_df.groupBy(PERSON, "stay_number").agg(
                F.max(CITY).alias(CITY),
                F.min(_PURCHASED_AT).alias("first_purchase"),
                F.max(_PURCHASED_AT).alias("last_purchase"),
                F.count("*").alias("purchases"),
            )

        order_by = [_PURCHASED_AT, "order_id", *_ATTRIBUTES]
        observations = self.rows.select(PERSON, *order_by)
        return scan_groups(
            observations, [PERSON], order_by, aggregate_runs, self.hot_people
        )

    def dimension(self) -> DataFrame:
        """Build the history with deterministic surrogate keys 1 to N, by customer and time."""
        # Without hot keys, one range shuffle serves both the history rebuild and key assignment.
        df = self.rows if self.hot_people else self.rows.repartitionByRange(PERSON)
        order_by = [PERSON, "run", "first_seen", *_ATTRIBUTES]
        keyed_df = number_rows(self._history_of(df), "customer_key", order_by)
        return keyed_df.select(*DIM_CUSTOMERS_COLUMNS)

    def at_versions(self, versions: DataFrame) -> DataFrame:
        """Join each purchase to the version valid on its sale date, replacing its own address."""
        return point_in_time_join(
            self.rows.drop(*ADDRESS), versions, PERSON, SALE_DATE, hot=self.hot_people
        )

    def _history_of(self, df: DataFrame) -> DataFrame:
        return rebuild_history(
            df,
            CUSTOMER_DIMENSION,
            tracked=[CITY],
            observed_at=_PURCHASED_AT,
            tiebreak=["order_id"],
            hot=self.hot_people,
        )


def assign_stable_surrogate_keys(
    existing_df: DataFrame, versions: DataFrame, after: int, hot: HotKeys
) -> DataFrame:
    """Assign surrogate keys to rebuilt `versions`, keeping fact references to `existing_df` valid.

    A version keeps its key if its customer, address and start date match; its end date may differ.
    Other versions get keys from `after + 1`. `hot` identifies customers with very many versions.
    """
    keyed_df = reuse_surrogate_keys(
        existing_df,
        versions.select(*_VERSION_COLUMNS),
        "customer_key",
        identity=[PERSON, "valid_from", *_ATTRIBUTES],
        tiebreak=[F.asc_nulls_last("valid_to")],
        after=after,
        hot=hot,
    )
    return keyed_df.select(*DIM_CUSTOMERS_COLUMNS)


def restore_reported_versions(
    history: DataFrame, reported_df: DataFrame, hot: HotKeys
) -> DataFrame:
    """Merge stored versions from reported changes into a rebuilt `history` without surrogate keys.

    For affected customers, each version ends when the next one starts. Reported changes sort after
    orders on the same date.
    """

    def recompute_end_dates(groups: WholeGroups) -> DataFrame:
        groups.add_next("_next_start", F.col("valid_from"))
        end_date = F.col("_next_start")
        return groups.rows.withColumns(
            {"valid_to": end_date, "is_current": end_date.isNull()}
        )

    history = materialize(history)
    combined_df = semi_join(history, reported_df, PERSON).unionByName(
        reported_df, allowMissingColumns=True
    )
    order_by = ["valid_from", "customer_key", "run", "first_seen", *_ATTRIBUTES]
    updated_df = scan_groups(
        combined_df, [PERSON], order_by, recompute_end_dates, hot
    ).select(*_VERSION_COLUMNS)
    return updated_df.union(
        anti_join(history, reported_df, PERSON).select(*_VERSION_COLUMNS)
    )


def build_dimension_with_changes(
    orders: DataFrame, customers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build the dimension from both orders and reported changes, tracking the full address.

    Observations are deduplicated per customer and day, keeping a reported change if there is one,
    otherwise the latest order. The result has one current version per customer and no empty ranges.
    """
    purchases_df = join_orders_to_customers(orders, customers).withColumnRenamed(
        SALE_DATE, "day"
    )
    reported_df = changes.withColumnRenamed("change_date", "day").withColumn(
        "reported", F.lit(True)
    )
    observations = purchases_df.unionByName(reported_df, allowMissingColumns=True)
    deduplicated_df = greatest_per_key(
        observations.filter(all_not_null([PERSON, "day"])),
        [PERSON, "day"],
        ["reported", _PURCHASED_AT, "order_id", *_ATTRIBUTES],
    )
    versions = daily_history(deduplicated_df, PERSON, "day", _ATTRIBUTES)
    keyed_df = number_rows(versions, "customer_key", [PERSON, "valid_from"])
    return keyed_df.select(*DIM_CUSTOMERS_COLUMNS)
