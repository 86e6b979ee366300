"""Spark session fixture with auto-broadcast disabled, so small tables are planned like large ones."""

import pytest
from pyspark.sql import SparkSession

from starloom.session import configure_session


@pytest.fixture
def as_if_large(spark) -> SparkSession:
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
