"""Predefined queries. Each takes a SparkSession and a `DataFolder` path and returns a DataFrame.

The input folder is never modified. Queries that load tables use a temporary warehouse under
`spark.checkpoint.dir`; to load production tables, call the jobs in `adledger.plans` directly.
Queries that can be expressed in SQL have a reference `.sql` file of the same name alongside them.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adledger.queries import (
    analytics,
    estimates,
    ingest,
    reports,
    streams,
    syncs,
    tables,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    return {
        name: function
        for module in (syncs, ingest, reports, tables, analytics, streams, estimates)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
