"""Concurrent submission of independent Spark jobs, so small jobs do not leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

_Result = TypeVar("_Result")


def run_concurrently(
    spark: SparkSession, job: Callable[[str], _Result], names: Iterable[str]
) -> dict[str, _Result]:
    """Run ``job`` for each name in the caller's job group and return the results keyed by name."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}
