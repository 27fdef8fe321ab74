"""Query registry for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basisbook.queries import (
    accounts,
    activity,
    feeds,
    market,
    models,
    portfolio,
    risk,
    store,
    streams,
    symbols,
    tax,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    store,
    feeds,
    symbols,
    portfolio,
    tax,
    risk,
    accounts,
    activity,
    market,
    streams,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: query
        for module in _TOPIC_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
