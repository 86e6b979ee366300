"""Rebuild the whole warehouse in dependency order, and resume an interrupted rebuild.

Every table is published with watermarks identifying the refresh and run that built it. Completion
is therefore recorded atomically with the data, and a restart needs no other state.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import AMOUNT_TYPE
from starloom.jobs.bronze import LOAD_ID, load_bronze
from starloom.jobs.customers import rebuild_customers
from starloom.jobs.products import rebuild_products
from starloom.jobs.sales import rebuild_sales
from starloom.jobs.silver import SILVER_STAGES
from starloom.operators.frames import null_cells, union_all
from starloom.plans.shop import (
    RawExportShop,
    PublishedShop,
    RawTableReader,
    get_load_watermarks,
)
from starloom.schemas import SOURCES
from starloom.session import run_concurrently
from starloom.sources.landing import unpack_files
from starloom.sources.scratch import scratch_scope
from starloom.sources.tables import Watermarks, Table
from starloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class _Step:
    """A refresh step: a `build` callable that takes watermarks, and the `tables` it publishes."""

    build: Callable[[Watermarks], object]
    tables: list[Table]


# The column whose sum is each table's control total.
_CONTROL_TOTALS = {
    "clean_order_payments": "payment_value",
    "clean_order_items": "price",
    "fact_sales": "product_unit_price",
}


def refresh_from_files(
    warehouse: Warehouse,
    csv_folder: str,
    refresh_id: str | None = None,
    file_prefix: str = "",
    *,
    allow_missing: bool = False,
) -> None:
    """Rebuild all thirteen Bronze, Silver and Gold tables; no step starts after one has failed.

    Rerunning with the same `refresh_id`, such as the business date, skips completed steps.
    `file_prefix` and `allow_missing` are passed to `load_bronze`.
    """
    load = partial(
        load_bronze,
        warehouse,
        csv_folder,
        SOURCES,
        file_prefix,
        allow_missing=allow_missing,
    )
    bronze_step = _Step(
        load, [warehouse.bronze(source.raw_table) for source in SOURCES]
    )
    waves = chain(
        [[bronze_step]], _plan_silver_and_gold(warehouse, PublishedShop(warehouse).raw)
    )
    _run_stages(warehouse, waves, refresh_id)


def refresh_from_bronze(
    warehouse: Warehouse, raw: RawTableReader, refresh_id: str | None = None
) -> None:
    """Like `refresh_from_files`, for raw tables that are already loaded."""
    _run_stages(warehouse, _plan_silver_and_gold(warehouse, raw), refresh_id)


def is_refresh_current(warehouse: Warehouse) -> bool:
    """Return whether a refresh has completed since any Bronze table was last replaced."""
    return warehouse.gold("fact_sales").mark("bronze_loads") == _get_bronze_load_ids(
        warehouse
    )


def _get_bronze_load_ids(warehouse: Warehouse) -> list[str | None]:
    return [warehouse.bronze(source.raw_table).mark(LOAD_ID) for source in SOURCES]


def _plan_silver_and_gold(
    warehouse: Warehouse, raw: RawTableReader
) -> Iterator[list[_Step]]:
    """Yield the steps in stages, each of which depends only on earlier stages.

    Bronze is read lazily when the first stage is requested, so it need not be loaded until then.
    """
    shop = PublishedShop(warehouse)
    load_marks = {
        **get_load_watermarks(raw),
        "bronze_loads": _get_bronze_load_ids(warehouse),
    }

    def make_step(table: Table, build: Callable[..., Table], *inputs: object) -> _Step:
        return _Step(
            lambda marks: build(warehouse, *inputs, {**marks, **load_marks}), [table]
        )

    def build_customers(target: Warehouse, marks: Watermarks) -> Table:
        return rebuild_customers(target, shop.purchases, marks)

    for stage in SILVER_STAGES:
        yield [
            make_step(warehouse.silver(src.clean_table), stage[src], raw)
            for src in stage
        ]
    yield [
        make_step(warehouse.gold("dim_customers"), build_customers),
        make_step(warehouse.gold("dim_products"), rebuild_products),
    ]
    yield [make_step(warehouse.gold("fact_sales"), rebuild_sales, shop)]


@scratch_scope()
def _run_stages(
    warehouse: Warehouse, waves: Iterable[list[_Step]], refresh_id: str | None
) -> None:
    warehouse.create_namespaces()
    refresh_id = refresh_id or uuid4().hex
    marks = {"refresh": refresh_id, "run": _record_run(warehouse, refresh_id)}

    def is_finished(step: _Step) -> bool:
        return all(table.mark("refresh") == refresh_id for table in step.tables)

    pending = []
    for stage in waves:
        # Once any step runs, all later stages must run too, as they may depend on it.
        pending = (
            stage if pending else [step for step in stage if not is_finished(step)]
        )
        run_concurrently(warehouse.spark, lambda step: step.build(marks), pending)


def _record_run(warehouse: Warehouse, refresh_id: str) -> int:
    """Log a refresh attempt and return its run number."""
    log_dir = f"{warehouse.location}/_refreshes/{refresh_id}"
    run = len(warehouse.files.names(log_dir)) + 1
    warehouse.files.write_text(
        f"{log_dir}/run-{run}", warehouse.spark.sparkContext.applicationId
    )
    return run


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Report each Bronze, Silver and Gold table's run, row count, null count and control total."""
    layers = {
        getattr(warehouse.namespaces, layer): layer
        for layer in ("bronze", "silver", "gold")
    }

    def summarize_table(table: Table) -> DataFrame:
        namespace, _, name = table.name.partition(".")
        df = table.read()
        return df.agg(
            F.lit(name).alias("table_name"),
            F.lit(layers[namespace]).alias("layer"),
            F.lit(table.mark("run")).cast("int").alias("built_by_run"),
            F.count("*").alias("row_count"),
            null_cells(df),
            F.sum(_CONTROL_TOTALS.get(name, F.lit(None).cast(AMOUNT_TYPE))).alias(
                "amount"
            ),
        )

    tables = (
        table for table in warehouse.tables() if table.name.partition(".")[0] in layers
    )
    return union_all(map(summarize_table, tables))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build a full warehouse from the archived CSV files and summarize its tables."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = unpack_files(RawExportShop(spark, folder).landing_lines)
    refresh_from_files(warehouse, landing_dir, allow_missing=True)
    return summarize_tables(warehouse).drop("built_by_run")
