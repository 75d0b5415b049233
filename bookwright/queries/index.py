"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bookwright.queries import (
    audit,
    book,
    curation,
    delivery,
    feed,
    history,
    intake,
    models,
    reconciliation,
    streams,
)

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    intake,
    reconciliation,
    curation,
    delivery,
    streams,
    history,
    feed,
    audit,
    book,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public ``(spark, data_dir, ...)`` functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
