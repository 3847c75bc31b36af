"""Utilities for submitting independent Spark jobs concurrently."""

import contextvars
import threading
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T], at_once: int = 6
) -> list[R]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Spark jobs inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(func),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]


class ThreadSafeCache:
    """A cache that computes each value once, even when multiple threads request it concurrently."""

    def __init__(self):
        self._locks: dict[Hashable, threading.Lock] = {}
        self._results = {}

    def get[R](self, key: Hashable, compute: Callable[[], R]) -> R:
        """Return the cached value for ``key``, calling ``compute`` on a cache miss."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]
