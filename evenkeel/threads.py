"""Submit independent Spark jobs concurrently so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 8


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Threads inherit the caller's job group and scheduler pool.
    """
    items = list(items)
    if parallelism == 1 or len(items) <= 1:
        return [func(item) for item in items]
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
