"""Registry of queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hazecast.plans import (
    exploration,
    features,
    ingestion,
    learning,
    monitoring,
    runs,
    serving,
    storage,
    streams,
)

_MODULES = (
    ingestion,
    storage,
    features,
    monitoring,
    exploration,
    learning,
    serving,
    runs,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public DataFrame-returning functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
