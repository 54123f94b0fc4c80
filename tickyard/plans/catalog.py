"""Named query discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickyard.plans import (
    alerts,
    analytics,
    dashboard,
    feeds,
    landing,
    models,
    monitoring,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    feeds,
    landing,
    warehouse,
    dashboard,
    alerts,
    analytics,
    monitoring,
    streams,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
