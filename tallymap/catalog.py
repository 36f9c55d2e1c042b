"""Query registry. A query takes a SparkSession and a directory of source tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "jobs",
    "plans",
    "audits",
    "maps",
    "analysis",
    "people",
    "identity",
    "estimates",
    "streaming",
)

Query = Callable[..., DataFrame]


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions defined in a package's `queries` module, keyed by name."""
    module = import_module(f"tallymap.{topic}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
