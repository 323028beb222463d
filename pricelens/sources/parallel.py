"""Submit independent writes concurrently so that small ones don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps concurrently and return their results. Failures are raised after all finish."""
    # Each thread inherits the caller's job group and scratch scope. Spark tracks the running query
    # in thread-local properties, so each step needs its own copy.
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
