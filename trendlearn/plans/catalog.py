"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendlearn.plans import (
    classifiers,
    components,
    digit_files,
    evaluation,
    growth,
    neighbors,
    overlap,
    steps,
    streams,
    trending_files,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    trending_files,
    overlap,
    growth,
    digit_files,
    components,
    neighbors,
    classifiers,
    evaluation,
    streams,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Collect the public functions of the query modules."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
