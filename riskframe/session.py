"""Helpers for creating and configuring a Spark session and running concurrent actions on it."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Each concurrent fit caches its own copy of the data; lower this if memory is limited.
CONCURRENCY_SETTING = "spark.riskframe.concurrentActions"
DEFAULT_CONCURRENCY = "8"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a call site for every column expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings that can be changed on a running session, and that the jobs' wide plans depend on.
RUNTIME_SETTINGS = {
    # The JVM does not JIT-compile longer methods; interpreting them is several times slower per row.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session for the jobs. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("riskframe")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply any runtime settings not already set and return the session. Called by the sources."""
    for name, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Model fits and report writers spend much of their time between short stages; submitting them
    together keeps the executors busy. Threads inherit the caller's job groups and tags.
    """
    with ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENCY_SETTING, DEFAULT_CONCURRENCY))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
