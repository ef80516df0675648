"""Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, first: Callable[[], Any], *others: Callable[[], Any]
) -> list:
    """Run the callables concurrently and return their results in argument order.

    Their Spark jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(len(others)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in others
        ]
        return [first(), *(future.result() for future in futures)]


class locked_cached_property(cached_property):
    """A thread-safe cached property: one thread computes the value while the others block."""

    def __get__(self, instance: object, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.RLock()):
            return super().__get__(instance, owner)
