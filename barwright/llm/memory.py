"""Utilities for reducing the memory footprint of idle Python workers.

Spark reuses Python workers across tasks, and allocators retain freed memory. Without an explicit
release, an executor would hold the combined peak memory of its workers through all later stages.
"""

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark import TaskContext


def release_memory() -> None:
    """Release unused memory held by Arrow and the C allocator to the operating system.

    PyArrow only releases its default pool, regardless of which pool `release_unused` is called on.
    On workers, Arrow is left using the C allocator afterwards to avoid maintaining a second heap.
    """
    original_pool = pa.default_memory_pool()
    for backend in pa.supported_memory_backends():
        pa.set_memory_pool(getattr(pa, f"{backend}_memory_pool")())
        pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool() if TaskContext.get() else original_pool)


def releasing[Work: Callable[[Iterator], Iterator]](work: Work) -> Work:
    """Decorate a function to release memory before and after it processes a task's batches."""

    @wraps(work)
    def wrapper(batches: Iterator) -> Iterator:
        release_memory()
        yield from work(batches)
        release_memory()

    return wrapper
