"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries import (
    bars,
    book,
    estimates,
    feed,
    indicators,
    market,
    result_logs,
    series,
    tick_files,
    tick_streams,
    topic,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    feed,
    topic,
    tick_files,
    series,
    indicators,
    tick_streams,
    market,
    book,
    estimates,
    result_logs,
    bars,
    words,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, if any."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
