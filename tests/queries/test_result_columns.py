"""Tests that every query's output matches its published schema."""

from configparser import ConfigParser
from pathlib import Path

from starloom.registry import named_queries
from tests.support import runs

PUBLISHED_COLUMNS = ConfigParser()
PUBLISHED_COLUMNS.read(Path(__file__).with_name("result_columns.ini"))


@runs(sorted(named_queries()), "empty")
def test_result_matches_published_schema(result, query):
    assert result.schema == " ".join(PUBLISHED_COLUMNS["columns"][query].split())
