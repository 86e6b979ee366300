"""Build, maintain and query a sales warehouse. Each command is one Spark application."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from starloom.audits.files import audit_csv_folder, reconcile_files
from starloom.jobs.customers import (
    merge_staged_changes,
    stage_changes,
    stage_csv_changes,
    staging_table,
)
from starloom.jobs.erasure import erase_people
from starloom.jobs.increments import load_incremental_files
from starloom.jobs.listed_files import load_listed_files
from starloom.jobs.refresh import summarize_tables, refresh_from_files
from starloom.jobs.sales import backfill_sales, rekey_sales
from starloom.plans.shop import PublishedShop, Shop
from starloom.registry import named_queries
from starloom.schemas import PERSON
from starloom.session import start_session
from starloom.sources.warehouse import Namespaces, Warehouse


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    names = {
        layer: getattr(args, f"{layer}_namespace") for layer in asdict(Namespaces())
    }
    return Warehouse(spark, args.warehouse, Namespaces(**names))


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild Bronze, Silver and Gold from a folder of CSV files."""
    warehouse = _warehouse(spark, args)
    refresh_from_files(warehouse, args.csv_folder, args.refresh_id, args.file_prefix)
    return summarize_tables(warehouse)


def increment(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV files that Bronze lacks and bring Silver and Gold up to date."""
    folders = [args.csv_folder, *args.more_folders]
    load_incremental_files(_warehouse(spark, args), folders, args.file_prefix)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the named CSV files, each into an all-text table of its own."""
    load_listed_files(
        _warehouse(spark, args), args.csv_folder, args.file_names, args.namespace
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the staged address changes into the customer dimension, all or nothing."""
    warehouse = _warehouse(spark, args)
    if args.stage:
        stage_changes(warehouse, spark.read.parquet(args.stage))
    if args.stage_csv:
        stage_csv_changes(warehouse, {basename(args.stage_csv): args.stage_csv})
    merge_staged_changes(warehouse, keep_intermediate=args.keep_intermediate)


def rekey(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repoint the stored sales whose customer version a merge has ended."""
    return rekey_sales(_warehouse(spark, args))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute a range of purchase dates in the sales fact from Bronze."""
    warehouse = _warehouse(spark, args)
    backfill_sales(
        warehouse, Shop(PublishedShop(warehouse).raw), args.first_day, args.last_day
    )


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase people and their orders from every table, and list the old copies left to delete."""
    erasure = erase_people(
        _warehouse(spark, args), spark.read.text(args.people).toDF(PERSON)
    )
    for table, rows in erasure.erased_rows.items():
        print(f"{table}: {rows} rows erased")
    for path in erasure.copies_left:
        print(f"still to delete: {path}")


def inspect_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check CSV files for header drift and malformed records, without loading them."""
    return audit_csv_folder(spark, args.csv_folder, args.file_prefix)


def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Account for every record of every CSV file in Bronze or its quarantine."""
    return reconcile_files(_warehouse(spark, args), args.csv_folder, args.file_prefix)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a query that `list` names, on a warehouse or a folder of raw exports."""
    query = named_queries()[args.name]
    if not args.target:
        return query(spark, args.folder)
    if "target" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} has nothing to keep in a target warehouse")
    return query(spark, args.folder, target=args.target)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query tables such as gold_dw.fact_sales, or insert into gold_dw.stg_customer_changes."""
    warehouse = _warehouse(spark, args)
    staging_table(warehouse)
    warehouse.register_in_catalog()
    return spark.sql(args.statement)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="Describe the named queries.").set_defaults(
        action=None
    )

    warehouse, files, result = (ArgumentParser(add_help=False) for _ in range(3))
    warehouse.add_argument("warehouse", help="the folder that holds the warehouse")
    for layer, name in asdict(Namespaces()).items():
        warehouse.add_argument(
            f"--{layer}-namespace", default=name, help=f"by default {name}"
        )
    files.add_argument("csv_folder", help="a folder of files named <source>_<anything>")
    files.add_argument(
        "--file-prefix", default="", help="text that precedes <source> in the names"
    )
    result.add_argument(
        "--output", help="a new folder for the whole result, instead of a preview"
    )

    def command(action: Callable, *arguments: ArgumentParser) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        added = commands.add_parser(
            name, parents=arguments, help=summary, description=summary
        )
        added.set_defaults(action=action)
        return added

    refreshing = command(refresh, warehouse, files, result)
    refreshing.add_argument(
        "--refresh-id", help="give the same id again to resume after a stop"
    )
    command(increment, warehouse, files).add_argument("more_folders", nargs="*")
    loading = command(load, warehouse)
    loading.add_argument("csv_folder")
    loading.add_argument("file_names", nargs="+")
    loading.add_argument(
        "--namespace", help="where the tables go, by default into Bronze"
    )
    merging = command(merge, warehouse)
    merging.add_argument(
        "--stage", help="Parquet changes to append to the staging table first"
    )
    merging.add_argument(
        "--stage-csv", help="a headed CSV file of changes to append first"
    )
    merging.add_argument(
        "--keep-intermediate",
        action="store_true",
        help="apply every change, not only the latest",
    )
    command(rekey, warehouse, result)
    backfilling = command(backfill, warehouse)
    backfilling.add_argument("first_day", type=date.fromisoformat)
    backfilling.add_argument("last_day", type=date.fromisoformat)
    command(erase, warehouse).add_argument(
        "people", help=f"a text file with one {PERSON} a line"
    )
    command(inspect_files, files, result)
    command(reconcile, warehouse, files, result)
    running = command(run, result)
    running.add_argument("name", choices=named_queries(), metavar="name")
    running.add_argument("folder")
    running.add_argument(
        "--target", help="a warehouse that keeps the model, sketches or sample"
    )
    command(sql, warehouse, result).add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure raises, so the process ends with a non-zero status."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    result = args.action(start_session(f"starloom {args.action.__name__}"), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=40)
