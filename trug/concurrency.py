"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in input order.

    Iterative fits and small writes leave most executors idle between stages, so overlapping
    them reduces job runtime. The actions inherit the caller's job group and tags.
    """
    # Wrap each action separately so it gets its own copy of the local properties Spark mutates.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
