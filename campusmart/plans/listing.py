"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "warehouse",
    "kpi",
    "quality",
    "grades",
    "students",
    "teaching",
    "models",
)


def discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a ``queries`` module. Each takes a SparkSession and a source directory."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all query packages, keyed by name."""
    modules = (
        import_module(f"{__package__}.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
