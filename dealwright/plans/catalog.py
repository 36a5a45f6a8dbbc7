"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

from dealwright import plans


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir)`` functions in the ``jobs`` modules, keyed by name."""
    subpackages = (
        entry.name for entry in pkgutil.iter_modules(plans.__path__) if entry.ispkg
    )
    modules = (
        import_module(f"{plans.__name__}.{subpackage}.jobs")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "data_dir",
    ]
