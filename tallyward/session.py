"""SparkSession setup for the CLI, and concurrency helpers that work with any session."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_CONCURRENT_ACTIONS = 8
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each application has a single session, so disable isolation to let similar plans share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Local-mode tasks are short, so large memory pages and young generation resizing would dominate the runtime.
_LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=256m",
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("tallyward")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, tuned for data that fits on one machine."""
    cores = cores or os.cpu_count() or 1
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        {**_LOCAL_SETTINGS, **parallelism_settings, **(settings or {})}
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Actions inherit the caller's job group and scheduler pool. A failure is raised only after all actions finish.
    """
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def memoize(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe memoized wrapper. The first caller computes the result while other callers block."""
    lock, cached = Lock(), cache(compute)

    def wrapper() -> Result:
        with lock:
            return cached()

    return wrapper
