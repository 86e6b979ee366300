"""Helpers for capturing a job's DataFrames and query plans."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame

SHUFFLE_EXCHANGE = "Exchange hashpartitioning"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def capture_dataframes(monkeypatch, target: object, name: str) -> list[DataFrame]:
    """Patch a function and return a list that collects the DataFrames passed to it."""
    captured, original = [], getattr(target, name)

    def spy(*args):
        captured.extend(arg for arg in args if isinstance(arg, DataFrame))
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return captured


def capture_query_plans(monkeypatch, target: object, name: str) -> list[str]:
    """Like `capture_dataframes`, but collect each DataFrame's query plan at call time."""
    plans, original = [], getattr(target, name)

    def spy(*args):
        plans.extend(get_query_plan(arg) for arg in args if isinstance(arg, DataFrame))
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return plans
