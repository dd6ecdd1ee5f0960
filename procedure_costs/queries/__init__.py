"""Every job and report exposed as a function of `(spark, data_dir)`, for notebooks and experiments.

`data_dir` holds each input kind in `schemas.INPUT_SCHEMAS` as `<kind>.parquet`, or in its raw form
as a file or folder named after the kind. Queries that publish tables or files write to a
fresh scratch warehouse. Only the database queries write outside it, and only if a database
is configured in the session.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "claims",
    "prices",
    "descriptions",
    "dictionary",
    "places",
    "analysis",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every topic module, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
