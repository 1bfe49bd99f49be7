"""Submit independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache, cached_property
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the steps in a thread pool and return their results in submission order.

    Steps inherit the caller's job group and scratch scope. Exceptions are raised only after all
    steps have finished, so no writes are still in progress when the caller handles a failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def run_once(step: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize a step so the first caller runs it and all others wait for the cached result."""
    cached_step, lock = cache(step), Lock()

    def wrapper() -> Result:
        with lock:
            return cached_step()

    return wrapper


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once per instance."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
