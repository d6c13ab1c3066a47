"""Improve cluster utilization by tuning task counts and submitting independent jobs concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def compute_task_count(
    target_tasks: int, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a task count near ``target_tasks``, clamping rows per task to [min_rows, max_rows]."""
    return max(
        math.ceil(
            n_rows / min(max(math.ceil(n_rows / target_tasks), min_rows), max_rows)
        ),
        1,
    )


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run the jobs in threads that inherit the caller's job group; return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
