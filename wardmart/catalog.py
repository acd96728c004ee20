"""Discover the built-in queries by name for the CLI and tests."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "ingest",
    "cleansing",
    "mart",
    "quality",
    "reports",
    "journeys",
    "incremental",
    "governance",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"wardmart.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
