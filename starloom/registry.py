"""Discover the jobs, audits, reports and models that can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("jobs", "streaming", "audits", "reports", "models")


@cache
def named_queries() -> dict[str, Query]:
    """Return all public `(spark, folder) -> DataFrame` functions, keyed by name."""
    packages = [import_module(f"starloom.{name}") for name in _PACKAGES]
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in packages
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return dict(
        member for module in modules for member in inspect.getmembers(module, _is_query)
    )


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "folder"]
    return has_query_params and signature.return_annotation is DataFrame
