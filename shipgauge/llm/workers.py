"""Per-job caching and memory cleanup for Python workers that are reused across tasks."""

from __future__ import annotations

import ctypes
import gc
import platform
from collections.abc import Callable
from typing import Any, TypeVar

import pyarrow as pa

T = TypeVar("T")

_GLIBC = ctypes.CDLL(None) if platform.libc_ver()[0] == "glibc" else None

# Holds a single entry: this process's most recent job and the objects cached for it.
_worker_cache_by_job: dict[str, dict[Callable, Any]] = {"": {}}


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and glibc would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if _GLIBC:
        _GLIBC.malloc_trim(0)


def begin_task(job_id: str) -> None:
    """Clear the worker cache if it belongs to a job other than ``job_id``."""
    if job_id not in _worker_cache_by_job:
        _worker_cache_by_job.clear()
        _worker_cache_by_job[job_id] = {}
        gc.collect()
        release_memory()


def get_worker_cached(factory: Callable[..., T], *args: Any) -> T:
    """Return ``factory(*args)``, cached by ``factory`` for the current job on this worker."""
    (cache,) = _worker_cache_by_job.values()
    if factory not in cache:
        cache[factory] = factory(*args)
    return cache[factory]
