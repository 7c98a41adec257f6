"""Catalog of named queries. Each takes a session and a data directory and returns a DataFrame."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "bronze",
    "silver",
    "gold",
    "plans",
    "dashboard",
    "quality",
    "insights",
    "spatial",
    "models",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = [import_module(f"civiclake.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
