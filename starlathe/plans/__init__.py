"""Jobs and reports, with one package per subject area.

In each package, ``queries`` runs the reports on a directory of source tables, and ``sql`` defines the equivalent
DuckDB queries that the tests use as a reference.
"""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

SUBJECT_AREAS = (
    "audits",
    "clickstream",
    "landing",
    "orders",
    "plays",
    "rentals",
    "reviews",
    "trips",
    "weblogs",
)
QUERY_MODULES = tuple(f"{__name__}.{subject}.queries" for subject in SUBJECT_AREAS)


def discover_queries(
    modules: Iterable[str] = QUERY_MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions by name. Each takes a SparkSession and a source data directory."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
