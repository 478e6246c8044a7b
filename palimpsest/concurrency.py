"""Submit independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cached_property
from threading import Lock, RLock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 16


class JobGroupExecutor(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group. Exiting its ``with`` block waits for them."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(_MAX_CONCURRENT_JOBS)
        self._spark = spark

    def start(self, funcs: Iterable[Callable[[], T]]) -> list[Future[T]]:
        """Submit the callables and return their futures without blocking."""
        return [
            self.submit(inheritable_thread_target(self._spark)(func)) for func in funcs
        ]


class locked_cached_property(cached_property):
    """Thread-safe cached property. Concurrent callers block while the first one computes the value."""

    def __get__(self, instance: object, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", RLock()):
            return super().__get__(instance, owner)


def once(func: Callable[[], T]) -> Callable[[], T]:
    """Wrap ``func`` so that it runs only on the first call. Other callers wait for its cached result or exception."""
    future, lock = Future(), Lock()

    def wrapper() -> T:
        with lock:
            if not future.done():
                try:
                    future.set_result(func())
                except Exception as error:
                    future.set_exception(error)
        return future.result()

    return wrapper


def run_concurrently(spark: SparkSession, funcs: Iterable[Callable[[], T]]) -> list[T]:
    """Run the callables concurrently and return their results in input order.

    If one fails, the rest finish before its exception is raised, so no write is left running.
    """
    with JobGroupExecutor(spark) as executor:
        futures = executor.start(funcs)
    return [future.result() for future in futures]
