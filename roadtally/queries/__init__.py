"""Ready-to-run queries: functions that take a SparkSession and a data directory and return a DataFrame.

Queries that write data use a new directory under `spark.checkpoint.dir`. A query that can be
expressed in SQL is followed by a DuckDB reference statement named `<QUERY>_SQL`, and the tests
compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
