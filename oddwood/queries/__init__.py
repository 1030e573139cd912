"""Predefined queries over a folder of credit tables.

Each query takes `(spark, folder)` and returns a DataFrame. Where the result can be expressed in
plain SQL, an adjacent `*_SQL` constant holds the DuckDB equivalent, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
