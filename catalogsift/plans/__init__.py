"""Ready-to-run jobs: each takes a SparkSession and a snapshot directory and returns a DataFrame.

A job connects source tables to operators. Search keywords and other settings are keyword arguments,
whose defaults follow one running example: a search for deadlock handling. Jobs that write data take
an ``output`` path, which defaults to a new directory under ``spark.checkpoint.dir``.

Each job module has a ``<module>_sql`` counterpart that expresses the same results in plain DuckDB
SQL. The tests validate the jobs against these reference queries.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs (the public functions of this package's job modules), keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__):
        if module_info.name != "common" and not module_info.name.endswith("_sql"):
            jobs |= jobs_in(importlib.import_module(f"{__name__}.{module_info.name}"))
    return jobs


def jobs_in(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
