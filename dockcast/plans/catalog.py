"""Look up the predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockcast.plans import (
    inference,
    ingestion,
    monitoring,
    registry,
    series,
    snapshots,
    stations,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    snapshots,
    series,
    stations,
    training,
    registry,
    inference,
    monitoring,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return all queries, keyed by name. A query is any public function defined in a query module."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB statement equivalent to a query, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
