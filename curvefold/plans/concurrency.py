"""Run independent Spark actions concurrently."""

import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_CANCEL_INTERVAL_SECS = 0.05
_MAX_THREADS = 32


def run_concurrently[Result](
    spark: SparkSession,
    calls: Iterable[Callable[[], Result]],
    deadline: float | None = None,
) -> list[Result | None]:
    """Run the callables in a thread pool and return their results in input order.

    If one call fails, the Spark jobs of the others are cancelled and its error is raised. At the
    ``deadline``, a ``time.monotonic`` timestamp, unfinished calls are cancelled and return None.
    """
    calls = list(calls)
    sc = spark.sparkContext
    job_tag = f"curvefold-{uuid.uuid4().hex}"

    def run_with_tag(call: Callable[[], Result]) -> Result:
        sc.addJobTag(job_tag)
        return call()

    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        # Wrap each call separately so that it gets its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), call)
            for call in calls
        ]
        timeout = None if deadline is None else max(0.0, deadline - time.monotonic())
        try:
            finished, _ = wait(futures, timeout, FIRST_EXCEPTION)
        finally:
            # An iterative fit may be between jobs, so keep cancelling until every call is done.
            while not all(future.done() for future in futures):
                sc.cancelJobsWithTag(job_tag)
                wait(futures, _CANCEL_INTERVAL_SECS)
    return [
        future.result() if future in finished or not future.exception() else None
        for future in futures
    ]
