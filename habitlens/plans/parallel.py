"""Helpers for running independent Spark jobs concurrently and sizing compute-heavy stages."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6


def map_jobs(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on the items concurrently to keep the cluster busy; return results in order.

    The jobs inherit the caller's job group, tags and scratch scope, so cancelling the caller
    cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_jobs(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in order."""
    return map_jobs(spark, lambda job: job(), jobs)


def compute_task_count(
    spark: SparkSession, num_units: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks to use for ``num_units`` units of work.

    Uses up to one task per core as long as each gets at least ``min_per_task`` units, and more
    tasks if they would otherwise exceed ``max_per_task``.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(num_cores, num_units // min_per_task),
        math.ceil(num_units / max_per_task),
    )
