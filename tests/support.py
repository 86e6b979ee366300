"""Helpers for building small inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from starloom.schemas import CUSTOMER_CHANGES_SCHEMA, PRODUCTS, SOURCES
from starloom.sql_specs import build_standalone_query

_LINE_SCHEMA = StructType().add("file_name", StringType()).add("line_no", LongType())
_EXPORT_SCHEMAS = {
    **{source.raw_table: source.raw_schema for source in SOURCES},
    "raw_products_next": PRODUCTS.raw_schema,
    "stg_customer_changes": CUSTOMER_CHANGES_SCHEMA,
    "landing_lines": _LINE_SCHEMA.add("line_text", StringType()),
}


def runs(queries: str | Sequence[str], *datasets: str) -> pytest.MarkDecorator:
    """Parametrize a test to receive the `result` of each named query on each dataset."""
    names = [queries] if isinstance(queries, str) else queries
    return pytest.mark.parametrize(
        "query, shop", [(n, dataset) for dataset in datasets for n in names]
    )


def nulls_first(values: Iterable) -> list:
    """Return a sort key that orders tuples with nulls first, as Spark does."""
    return [(value is not None, value) for value in values]


@dataclass(frozen=True)
class Result:
    """A small in-memory query result, with timestamps as naive UTC datetimes."""

    columns: list[str]
    rows: list[tuple]
    schema: str = ""

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        def strip_timezone(value):
            return value.replace(tzinfo=None) if isinstance(value, datetime) else value

        records = df.toArrow().to_pylist()
        values = [tuple(map(strip_timezone, record.values())) for record in records]
        return cls(df.columns, values, ", ".join(map(" ".join, df.dtypes)))

    def select(self, *names: str) -> list[tuple]:
        indices = [self.columns.index(name) for name in names]
        return [tuple(row[index] for index in indices) for row in self.rows]

    def column(self, name: str) -> list:
        return [value for (value,) in self.select(name)]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        Result.of(df.select(*columns) if columns else df).rows, key=nulls_first
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual, expected = list(actual), list(expected)

    def mask_floats(row: tuple) -> tuple:
        return tuple(0.0 if isinstance(value, float) else value for value in row)

    def extract_floats(rows: list[tuple]) -> list[float]:
        sorted_rows = sorted(rows, key=lambda row: nulls_first(mask_floats(row) + row))
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])
    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9, abs=1e-12
    )


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema, timestamp_utc=False))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_exports(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write the raw exports as Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in _EXPORT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def run_sql(folder: str, sql: str) -> Result:
    """Run a DuckDB query that can reference the raw exports and the result of any SQL spec."""
    with duckdb.connect() as connection:
        for name in _EXPORT_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        relation = connection.sql(build_standalone_query(sql))
        return Result(relation.columns, relation.fetchall())


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    return run_sql(folder, sql).rows
