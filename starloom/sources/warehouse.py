"""File-based warehouse with one folder per namespace and one subfolder per table."""

import re
from dataclasses import astuple, dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

from starloom.schemas import PERSON, SALE_DATE
from starloom.session import configure_session, get_shuffle_partitions
from starloom.sources.catalog import update_catalog_view
from starloom.sources.filesystem import FileSystem, OwnFolder
from starloom.sources.layout import PartitionLayout
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.tables import AppendableTable, Table, quoted

# Shuffle partitions are sized for the fact table, about this many times the size of a dimension.
_PARTITIONS_PER_BUCKET = 16
_APPENDABLE_TABLES = {"stg_customer_changes"}
# Marker file that tells every session to keep the tables' catalog views up to date.
_SQL_NAMES = "_sql_names"
# Characters that would hide a table's folder, allow path traversal or be treated as a glob.
_UNSAFE_PATH_PATTERN = re.compile(r"^[._]|[%/:=*?\[\]{}\\]")


def _layouts(spark: SparkSession) -> dict[str, PartitionLayout]:
    """Return the partition layout of each incrementally updated table."""
    num_buckets = max(1, get_shuffle_partitions(spark) // _PARTITIONS_PER_BUCKET)
    return {
        "fact_sales": PartitionLayout(
            SALE_DATE, cluster_by=("customer_key", "product_id")
        ),
        "current_orders": PartitionLayout("load_month"),
        "distinct_orders": PartitionLayout("delivery_date"),
        "dim_customers": PartitionLayout(PERSON, num_buckets),
        "customer_change_log": PartitionLayout(PERSON, num_buckets),
        "versions_before_change_log": PartitionLayout(PERSON, num_buckets),
        "paid_purchases": PartitionLayout(
            "order_id", num_buckets, cluster_by=("order_id",)
        ),
        "dim_products": PartitionLayout("product_id", num_buckets),
    }


@dataclass(frozen=True)
class Namespaces:
    """The namespace for each warehouse layer."""

    bronze: str = "bronze_raw"
    silver: str = "silver_staging"
    gold: str = "gold_dw"
    quarantine: str = "quarantine"


class Warehouse:
    """A warehouse that stores all state under `location`, so any session can resume processing."""

    def __init__(
        self, spark: SparkSession, location: str, namespaces: Namespaces | None = None
    ):
        self.spark = configure_session(spark)
        self.files = FileSystem(spark, location)
        self.location = self.files.absolute(location)
        self.namespaces = namespaces or Namespaces()
        self._revised_namespaces = self.namespaces.silver, self.namespaces.gold
        self._layouts = _layouts(spark)
        self._own_writes: dict[str, OwnFolder] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    @classmethod
    def for_results(cls, spark: SparkSession, target: str | None) -> "Warehouse":
        """Return the warehouse at `target`, or a temporary one if no target is given."""
        return cls(spark, target) if target else cls.temporary(spark)

    def table(self, namespace: str, name: str) -> Table:
        folder = _UNSAFE_PATH_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
        table_cls = AppendableTable if name in _APPENDABLE_TABLES else Table
        return table_cls(
            self.spark,
            f"{namespace}.{name}",
            f"{self.location}/{namespace}/{folder}",
            self._layouts.get(name) if namespace in self._revised_namespaces else None,
            self._announce,
            self._own_writes,
        )

    def bronze(self, name: str) -> Table:
        return self.table(self.namespaces.bronze, name)

    def silver(self, name: str) -> Table:
        return self.table(self.namespaces.silver, name)

    def gold(self, name: str) -> Table:
        return self.table(self.namespaces.gold, name)

    def quarantine(self, name: str) -> Table:
        return self.table(self.namespaces.quarantine, name)

    def create_namespaces(self) -> None:
        """Create any missing namespace folders."""
        for namespace in astuple(self.namespaces):
            self.files.make_folder(f"{self.location}/{namespace}")

    def tables(self) -> list[Table]:
        """List the published tables across all namespaces."""
        candidates = (
            self.table(namespace, unquote(name))
            for namespace in self.files.names(self.location)
            for name in self.files.names(f"{self.location}/{namespace}")
        )
        return [table for table in candidates if table.exists()]

    def register_in_catalog(self) -> None:
        """Register every table as `namespace.table`. Later publishes refresh its catalog entry."""
        for namespace in astuple(self.namespaces):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)}")
        if not self.files.exists(marker := f"{self.location}/{_SQL_NAMES}"):
            self.files.write_text(marker, "")
        for table in self.tables():
            update_catalog_view(table)

    def _announce(self, table: Table) -> None:
        if self.files.exists(f"{self.location}/{_SQL_NAMES}"):
            update_catalog_view(table)
