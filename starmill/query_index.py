"""The ready-made queries by name. Each takes a session and the path of an extract."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "ingestion",
    "models",
    "quality",
    "history",
    "monitoring",
    "analytics",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """The public functions of every package's ``queries`` module."""
    modules = [import_module(f"starmill.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
