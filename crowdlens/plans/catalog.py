"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from crowdlens.plans import (
    authors,
    communities,
    crawl,
    examples,
    feed,
    links,
    models,
    posts,
    profiles,
    service,
    store,
    tags,
)


def _discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _discover_queries(
    crawl,
    posts,
    profiles,
    store,
    service,
    feed,
    authors,
    tags,
    communities,
    links,
    models,
)

# The same queries, with the example arguments that their reference SQL definitions use.
WORKED_EXAMPLES = QUERIES | _discover_queries(examples)
