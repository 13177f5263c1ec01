"""Run independent loads concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_CONCURRENCY = 8


def run_concurrently[T, R](
    spark: SparkSession,
    job: Callable[[T], R],
    items: Iterable[T],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> list[R]:
    """Run `job` on each item in a thread pool and return the results in input order.

    Jobs inherit the caller's Spark job group and tags.
    """
    with ThreadPoolExecutor(concurrency) as pool:
        # Wrap once per item, since threads that share a wrapper share its job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
