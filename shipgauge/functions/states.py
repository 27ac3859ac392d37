"""Predicates on deployment environment, deployment status and incident state.

These values are entered by people and tools, so the predicates ignore case and trailing spaces.
Join and grouping keys, in contrast, are always compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, rtrim

from shipgauge.functions.times import ColumnOrName

# Terminal deployment statuses, grouped by outcome.
SUCCESS_STATUSES = ("SUCCESS",)
FAILURE_STATUSES = ("FAILURE", "ERROR")


def is_one_of(column: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether ``column`` is in ``values``, ignoring case and trailing spaces; false for null."""
    normalized_values = [value.rstrip(" ").lower() for value in values]
    return coalesce(lower(rtrim(column)).isin(normalized_values), lit(False))


def is_production() -> Column:
    return is_one_of("environment", ["production"])


def has_succeeded() -> Column:
    return is_one_of("status", SUCCESS_STATUSES)


def has_failed() -> Column:
    return is_one_of("status", FAILURE_STATUSES)


def has_finished() -> Column:
    return is_one_of("status", SUCCESS_STATUSES + FAILURE_STATUSES)


def is_release() -> Column:
    """Check whether a row is a release, meaning a successful deployment to production."""
    return is_production() & has_succeeded()


def is_restored() -> Column:
    """Check whether an incident is closed and has a non-null ``closed_at``."""
    return is_one_of("state", ["closed"]) & col("closed_at").isNotNull()
