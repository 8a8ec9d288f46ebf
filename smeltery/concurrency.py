"""Helpers for submitting independent Spark jobs concurrently, so that small tables don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_WORKERS = 4


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = DEFAULT_WORKERS,
) -> list[Result]:
    """Apply `func` to every item and return the results in input order.

    A single worker runs sequentially and fails fast. With multiple workers, all calls finish
    before the first exception is raised, so that a retry never overlaps the previous attempt.
    """
    if workers == 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps, len(steps))
