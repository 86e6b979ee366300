"""Fixtures for the example shop's CSV files and a warehouse refreshed from them."""

import shutil
from pathlib import Path

import pytest

from starloom.jobs.refresh import refresh_from_files
from starloom.sources.warehouse import Warehouse
from tests.jobs import example_shop
from tests.support import write_files


@pytest.fixture(scope="session")
def csv_folder(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("landing"), example_shop.files())


@pytest.fixture(scope="session")
def first_refresh(spark, csv_folder, tmp_path_factory) -> Path:
    location = tmp_path_factory.mktemp("refreshed")
    refresh_from_files(
        Warehouse(spark, str(location)), csv_folder, "first", example_shop.FILE_PREFIX
    )
    return location


@pytest.fixture
def refreshed(spark, first_refresh, tmp_path) -> Warehouse:
    """Return a copy of the refreshed warehouse that the test can safely modify."""
    return Warehouse(spark, str(shutil.copytree(first_refresh, tmp_path / "refreshed")))
