"""Registry for looking up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import (
    features,
    ingestion,
    jobs,
    preparation,
    recommendations,
    retrieval,
    streams,
    traffic,
    training,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    jobs,
    ingestion,
    validation,
    preparation,
    traffic,
    features,
    retrieval,
    training,
    recommendations,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
