"""All jobs and reports, exposed as ``(spark, data_dir) -> DataFrame`` functions.

``data_dir`` is a dump of the system as of ``inputs.AS_OF``, with one Parquet table per input.
Reports are computed directly from the dump. Jobs run against a new warehouse in the shared
scratch folder and return the data they wrote.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]

_MODULES = ("inlets", "marts", "dashboards", "quality", "behaviour", "streams")


def catalogue() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find(name: str) -> Query:
    return catalogue()[name]
