"""Film catalogue jobs.

A job is a function that takes a SparkSession and the folder of archived tables and returns a DataFrame. Jobs that write
tables also accept `output`, the path of their store, which defaults to scratch space.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Every public function defined in this package's modules is a job."""
    modules = (
        importlib.import_module(f"{__name__}.{m.name}")
        for m in pkgutil.iter_modules(__path__)
        if not m.ispkg
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
