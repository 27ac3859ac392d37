"""Predicates that can be pushed down to Parquet to skip row groups and pages.

Pushdown requires literals, so the values of a small batch are collected to the driver. Larger
batches omit these predicates, which affects how much data is scanned but never the result.
"""

from __future__ import annotations

import operator
from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

MAX_LISTED_VALUES = 1_000

# Spark pushes down IN lists of up to ten values as equality filters; only those enable page skipping.
_MAX_IN_LIST_SIZE = 10
_MAX_IN_LISTS = 10


def collect_values_if_small(rows: DataFrame) -> set | None:
    """Collect a single-column DataFrame as a set, or return None above ``MAX_LISTED_VALUES`` rows."""
    collected = rows.limit(MAX_LISTED_VALUES + 1).collect()
    return (
        {row[0] for row in collected} if len(collected) <= MAX_LISTED_VALUES else None
    )


def _to_sql_literal(value: int | str | date) -> str:
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    return f"DATE '{value.isoformat()}'" if isinstance(value, date) else f"{value:d}L"


def build_in_predicate(column: str, values: Collection[int | str | date]) -> Column:
    """Build a predicate that tests whether a column or SQL expression is in ``values``."""
    literals = [_to_sql_literal(value) for value in sorted(values)]
    chunk_size = (
        _MAX_IN_LIST_SIZE
        if len(literals) <= _MAX_IN_LIST_SIZE * _MAX_IN_LISTS
        else len(literals)
    )
    in_lists = (
        ", ".join(literals[start : start + chunk_size])
        for start in range(0, len(literals), chunk_size)
    )
    return reduce(
        operator.or_,
        (expr(f"{column} IN ({in_list})") for in_list in in_lists),
        lit(False),
    )
