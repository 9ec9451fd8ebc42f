"""All named queries. Each takes a session and a data folder, and never changes that folder."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from afterimage.audits import queries as audits
from afterimage.models import queries as models
from afterimage.plans import queries as jobs
from afterimage.plans import steps
from afterimage.reports import queries as reports
from afterimage.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions that a query module defines, by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def named_queries() -> dict[str, Query]:
    """Every named query, by name."""
    modules = (jobs, streams, audits, reports, models, steps)
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
