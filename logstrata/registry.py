"""Registry of built-in queries. A query is a public function in a ``queries`` module that takes ``(spark, data_dir)``."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "streaming",
    "reports",
    "models",
    "sources",
    "operators",
    "functions",
)

Query = Callable[[SparkSession, str], DataFrame]


def get_queries(*packages: str) -> dict[str, Query]:
    """Return the queries in the given packages, keyed by name. Defaults to all packages."""
    modules = [
        import_module(f"logstrata.{package}.queries")
        for package in packages or PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
