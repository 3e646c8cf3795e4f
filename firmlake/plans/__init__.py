"""Named queries that run each job and report against a data directory with standard parameters.

Every query takes ``(spark, data_dir)`` and returns a DataFrame without modifying the directory; see
:class:`firmlake.plans.dataset.Dataset` for its layout. The files in ``sql/`` are independent DuckDB
implementations of the same queries, and the tests compare the results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions in this package's modules), keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if not module_info.ispkg
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
