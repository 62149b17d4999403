"""Fault injection that simulates worker loss in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

# Spark aborts a stage after four consecutive fetch failures.
_JOBS_BETWEEN_FAILURES = 5


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Report all shuffle files as lost to the scheduler every few jobs while the block runs."""
    sc = spark._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    finished = Event()
    host = sc.env().blockManager().blockManagerId().host()

    def inject_failures() -> int:
        failure_count, next_job_id = 0, 0
        while not finished.wait(0.01):
            active_job_id = max(status_tracker.getActiveJobsIds(), default=-1)
            if active_job_id >= next_job_id:
                sc.dagScheduler().workerRemoved(
                    "local", host, "a loss made up for the test"
                )
                failure_count = failure_count + 1
                next_job_id = active_job_id + _JOBS_BETWEEN_FAILURES
        return failure_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            finished.set()
    assert future.result(), "the block ended before anything was lost"
