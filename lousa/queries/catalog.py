"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lousa.queries import (
    archives,
    explore,
    files,
    names,
    predictions,
    reports,
    streams,
    updates,
    warehouse,
)

_MODULES = (
    archives,
    explore,
    files,
    names,
    predictions,
    reports,
    streams,
    updates,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
