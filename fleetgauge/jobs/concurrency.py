"""Run multiple Spark jobs concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], None]]) -> None:
    """Run `jobs` in parallel threads to make use of idle cores. Exceptions are propagated."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
