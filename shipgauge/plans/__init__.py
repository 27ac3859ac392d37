"""Predefined queries and jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each module has a companion ``*_sql`` module with reference implementations in plain DuckDB SQL,
which are not designed to scale. The tests check that both produce the same results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "collection",
    "merges",
    "streams",
    "polls",
    "audits",
    "frequency",
    "lead_time",
    "failures",
    "restore",
    "versions",
    "dashboard",
    "repositories",
    "predictions",
    "publishing",
)


def get_topic_queries(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries for one of ``TOPICS``, keyed by name."""
    module = importlib.import_module(f"{__name__}.{topic}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
