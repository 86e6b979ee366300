"""Tests that cube aggregation scales by adding tasks while keeping task size bounded."""

import re

from pyspark.sql import functions as F

from starloom.operators import cube
from tests.growth.watching import get_query_plan
from tests.support import collect_rows


def test_distinct_counts_use_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(cube, "_CELLS_PER_TASK", 50)
    df = spark.range(1_000).selectExpr("id", "id % 2 AS parity")
    cube_df = cube.cube_with_distinct_counts(
        df, ["parity"], {"units": F.lit(1)}, {"ids": "id"}
    )
    assert re.search(
        r"hashpartitioning\(_id#\w+, _counted#\w+, 20\)", get_query_plan(cube_df)
    )
    assert collect_rows(cube_df) == [
        (0, 0, 500, 500),
        (0, 1, 500, 500),
        (1, None, 1_000, 1_000),
    ]
