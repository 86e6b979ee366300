"""Shared fixtures for Spark sessions, test data and warehouses."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import SparkSession

from starloom.operators.skew import HOT_KEY_ROWS_SETTING
from starloom.registry import named_queries
from starloom.session import configure_session, start_session
from starloom.sources.warehouse import Warehouse
from tests import odd_shop
from tests.support import Result, write_exports

SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(
        "starloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(SHORT_JOB_JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _configure_low_split_thresholds(spark: SparkSession) -> SparkSession:
    session = configure_session(spark.newSession())
    session.conf.set(HOT_KEY_ROWS_SETTING, 10)
    return session


@pytest.fixture(params=["whole", "split"])
def either_plan(request, spark) -> SparkSession:
    """Run a test with the default hot-key threshold, then with one that triggers skew handling."""
    return spark if request.param == "whole" else _configure_low_split_thresholds(spark)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def exports(tmp_path_factory) -> dict[str, str]:
    """Map each dataset name to its raw export folder."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "odd": write_exports(tmp_path_factory.mktemp("odd"), odd_shop.tables()),
        "empty": write_exports(tmp_path_factory.mktemp("empty"), {}),
    }


def _get_query_and_shop(test: pytest.Item) -> tuple[str, str]:
    return test.callspec.params["query"], test.callspec.params["shop"]


@pytest.fixture(scope="session")
def result_of(request, spark, exports) -> Iterator[Callable[[str, str], Result]]:
    """Run the selected tests' queries in a thread pool and yield a function to look up results."""
    catalog_lock = Lock()

    def run_query(query: str, shop: str) -> Result:
        session = (
            _configure_low_split_thresholds(spark)
            if shop == "odd"
            else spark.newSession()
        )
        with catalog_lock if query == "published_sql_names" else nullcontext():
            return Result.of(named_queries()[query](session, exports[shop]))

    tests = [test for test in request.session.items if "result" in test.fixturenames]
    with ThreadPoolExecutor(6) as pool:
        futures = {
            case: pool.submit(run_query, *case)
            for case in dict.fromkeys(map(_get_query_and_shop, tests))
        }
        yield lambda query, shop: futures[query, shop].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(result_of, query, shop) -> Result:
    """Return the result of the test's `query` on its `shop` dataset."""
    return result_of(query, shop)


@pytest.fixture
def folder(exports, shop) -> str:
    return exports[shop]
