"""Helpers for running independent Spark actions concurrently, so small jobs share the cluster."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_THREADS = 8

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently and return their results in order.

    All actions finish before any exception is raised.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, items: Collection[_Item], action: Callable[[_Item], _Result]
) -> dict[_Item, _Result]:
    """Apply ``action`` to each item using :func:`run_in_parallel` and return results by item."""
    results = run_in_parallel(spark, *(partial(action, item) for item in items))
    return dict(zip(items, results, strict=True))
