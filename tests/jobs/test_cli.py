"""Tests for running jobs through the CLI."""

from datetime import date
from pathlib import Path

import pytest

from starloom.cli import main
from starloom.jobs.refresh import summarize_tables
from starloom.models.probability import load_model
from starloom.models.shipping import LATE_DELIVERY_MODEL, score_late_delivery
from starloom.plans.shop import PublishedShop
from starloom.registry import named_queries
from starloom.schemas import CUSTOMER_CHANGES_SCHEMA
from starloom.sources.warehouse import Warehouse
from tests.jobs import example_shop
from tests.jobs.faults import stopping_at
from tests.support import create_df, collect_rows, write_files

FILE_PREFIX_ARGS = "--file-prefix", example_shop.FILE_PREFIX


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == named_queries().keys()


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    assert [name for name in named_queries() if f"| `{name}` |" not in readme] == []


def test_unknown_query_is_a_usage_error():
    with pytest.raises(SystemExit):
        main(["run", "no_such_query", "anywhere"])


def test_rerunning_completed_refresh_only_prints_table_summary(
    refreshed, csv_folder, capsys
):
    main(
        [
            "refresh",
            refreshed.location,
            csv_folder,
            "--refresh-id",
            "first",
            *FILE_PREFIX_ARGS,
        ]
    )
    assert "fact_sales" in capsys.readouterr().out
    assert {table.manifest().version for table in refreshed.tables()} == {1}


def test_incremental_load_merge_and_report_end_to_end(spark, refreshed, tmp_path):
    location = refreshed.location
    changes_path = f"{tmp_path}/changes"
    report_path = f"{tmp_path}/report"
    new_files = example_shop.files({"order_payments": "o7,1,card,1,6.00"}, "today")
    address_changes = [("u3", "04000", "delta", "DD", date(2019, 1, 1))]
    create_df(spark, address_changes, CUSTOMER_CHANGES_SCHEMA).write.parquet(
        changes_path
    )

    main(
        [
            "increment",
            location,
            write_files(tmp_path / "inbox", new_files),
            *FILE_PREFIX_ARGS,
        ]
    )
    main(["merge", location, "--stage", changes_path])
    main(["run", "revenue_by_city_at_purchase", location, "--output", report_path])
    assert collect_rows(spark.read.parquet(report_path)) == [
        ("AA", "alpha", 5, 85.5, 6, 85.5),
        ("BB", "beta", 2, 5.5, 0, 0),
        ("DD", "delta", 0, 0, 1, 5.5),
    ]


def test_sql_reads_latest_version_and_prunes_date_partitions(
    refreshed, tmp_path, spark
):
    main(["backfill", refreshed.location, "2018-02-10", "2018-02-10"])
    query = "SELECT fact_id FROM gold_dw.fact_sales WHERE order_purchase_date = '2018-02-10'"
    main(["sql", refreshed.location, query, "--output", f"{tmp_path}/rows"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/rows")) == [("o2-1",)]
    ((plan,),) = spark.sql(f"EXPLAIN FORMATTED {query}").collect()
    assert any(
        "PartitionFilters" in line and "= 2018-02-10" in line
        for line in plan.splitlines()
    )


def test_sql_reads_table_after_schema_evolution(spark, refreshed, tmp_path):
    evolved_df = create_df(
        spark, [("c8", "yes")], "customer_id string, newsletter string"
    )
    refreshed.bronze("raw_customers").append(evolved_df, add_columns=True)
    query = "SELECT count(*) AS rows, count(newsletter) AS asked FROM bronze_raw.raw_customers"
    main(["sql", refreshed.location, query, "--output", f"{tmp_path}/counts"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/counts")) == [(8, 1)]


def test_alternating_refreshes_and_incremental_loads_create_no_duplicates(
    refreshed, warehouse, csv_folder, tmp_path
):
    def collect_table_summary(target):
        return collect_rows(summarize_tables(target).drop("built_by_run"))

    main(["increment", refreshed.location, csv_folder, *FILE_PREFIX_ARGS])
    assert {table.manifest().version for table in refreshed.tables()} == {1}

    late_files = example_shop.files(
        {"order_items": "o4,3,p4,,1,1", "products": "p9,toys"}, "late"
    )
    landing_dir = write_files(tmp_path / "inbox", late_files)
    main(["increment", warehouse.location, csv_folder, landing_dir, *FILE_PREFIX_ARGS])
    expected_summary = collect_table_summary(warehouse)
    main(["refresh", warehouse.location, csv_folder, *FILE_PREFIX_ARGS])
    with stopping_at("raw_order_items"):
        main(["increment", warehouse.location, landing_dir, *FILE_PREFIX_ARGS])
    main(["increment", warehouse.location, landing_dir, *FILE_PREFIX_ARGS])
    assert collect_table_summary(warehouse) == expected_summary
    assert warehouse.gold("fact_sales").read().count() == 8


def test_listed_files_are_loaded_into_custom_namespace(warehouse, tmp_path):
    files = {
        "orders.csv": "id,id,a.b\n01,NA,x\n1,2,3,4\n",
        "none.csv": "a\n",
        "other.csv": "",
    }
    load_args = ["load", warehouse.location, write_files(tmp_path / "landing", files)]
    with pytest.raises(FileNotFoundError, match="lacks absent.csv"):
        main([*load_args, "orders.csv", "absent.csv"])
    for _ in range(2):
        main([*load_args, "orders.csv", "none.csv", "--namespace", "mine"])
    counts = {table.name: table.read().count() for table in warehouse.tables()}
    assert counts == {"mine.none": 0, "mine.orders": 1, "quarantine.surplus_mine": 1}
    loaded_row = (
        warehouse.table("mine", "orders").read().drop("_ingested_at").first().asDict()
    )
    assert loaded_row == {
        "id": "01",
        "id_": None,
        "a.b": "x",
        "_source_file": "orders.csv",
    }


def test_catalog_table_reflects_merged_changes_staged_via_sql_or_csv(
    spark, refreshed, tmp_path
):
    def get_current_cities():
        return collect_rows(
            reader_session.table("gold_dw.dim_customers").filter("is_current"),
            "customer_city",
        )

    reader_session = spark.newSession()
    change_values = "('u3', '1', 'a', 'A', DATE '2019-01-01')"
    main(
        [
            "sql",
            refreshed.location,
            f"INSERT INTO gold_dw.stg_customer_changes VALUES {change_values}",
        ]
    )
    with stopping_at("dim_customers"):
        main(["merge", refreshed.location])
    assert get_current_cities() == [("alpha",), ("beta",)]

    header = "change_date,customer_city,customer_state,customer_unique_id,customer_zip_code_prefix"
    write_files(
        tmp_path, {"moves.csv": f'{header}\n2019-02-01," ""b""\n",NA,u1,007\n,"",,u2\n'}
    )
    main(["merge", refreshed.location, "--stage-csv", f"{tmp_path}/moves.csv"])
    assert get_current_cities() == [(' "b"\n',), ("a",)]
    assert collect_rows(spark.table("gold_dw.stg_customer_changes"))[:2] == [
        ("u1", "007", ' "b"\n', "NA", date(2019, 2, 1)),
        ("u2", None, "", None, None),
    ]


def test_new_session_scores_with_persisted_model(spark, refreshed):
    main(
        [
            "run",
            "late_delivery_risk",
            refreshed.location,
            "--target",
            refreshed.location,
        ]
    )
    reopened = Warehouse(spark.newSession(), refreshed.location)
    orders = PublishedShop(reopened).fact_orders
    assert (
        len(
            score_late_delivery(
                load_model(reopened, LATE_DELIVERY_MODEL), orders
            ).collect()
        )
        == 7
    )
